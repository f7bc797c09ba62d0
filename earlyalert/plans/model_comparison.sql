-- Rows, accuracy at 0.5, fail recall and exact ROC-AUC per model and scoring day.
WITH scored AS (
    SELECT DISTINCT r.model_name, r.code_module, r.code_presentation, r.id_student,
           r.scored_day, r.scored_at, r.p,
           CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM risk_scores r
    JOIN (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
      USING (code_module, code_presentation, id_student)
    WHERE r.p IS NOT NULL
),
q AS (
    SELECT model_name, scored_day, count(*) AS n,
           avg(((p >= 0.5)::INTEGER = label)::INTEGER) AS accuracy,
           CASE WHEN count(*) FILTER (WHERE label = 1) = 0 THEN 0
                ELSE count(*) FILTER (WHERE label = 1 AND p >= 0.5) / count(*) FILTER (WHERE label = 1)
           END AS recall_1,
           count(*) FILTER (WHERE label = 1) AS npos, count(*) FILTER (WHERE label = 0) AS nneg
    FROM scored GROUP BY ALL
),
pairs AS (
    SELECT a.model_name, a.scored_day,
           sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
    FROM (SELECT * FROM scored WHERE label = 1) a
    JOIN (SELECT * FROM scored WHERE label = 0) b USING (model_name, scored_day)
    GROUP BY ALL
)
SELECT q.model_name, q.scored_day, q.n::BIGINT AS n, q.accuracy::DOUBLE AS accuracy,
       q.recall_1::DOUBLE AS recall_1,
       CASE WHEN q.npos = 0 OR q.nneg = 0 THEN NULL ELSE coalesce(w.wins, 0) / (q.npos * q.nneg) END AS auc
FROM q LEFT JOIN pairs w USING (model_name, scored_day)
