-- Exact ROC-AUC per model, presentation and scoring day by pair counting, ties counting half.
WITH scored AS (
    SELECT DISTINCT r.model_name, r.code_module, r.code_presentation, r.id_student,
           r.scored_day, r.scored_at, r.p,
           CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM risk_scores r
    JOIN (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
      USING (code_module, code_presentation, id_student)
    WHERE r.p IS NOT NULL
),
pos AS (SELECT model_name, code_module, code_presentation, scored_day, p FROM scored WHERE label = 1),
neg AS (SELECT model_name, code_module, code_presentation, scored_day, p FROM scored WHERE label = 0),
cnt AS (
    SELECT model_name, code_module, code_presentation, scored_day,
           count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives
    FROM scored GROUP BY ALL
),
pairs AS (
    SELECT a.model_name, a.code_module, a.code_presentation, a.scored_day,
           sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0 END) AS wins
    FROM pos a JOIN neg b USING (model_name, code_module, code_presentation, scored_day) GROUP BY ALL
)
SELECT c.model_name, c.code_module, c.code_presentation, c.scored_day,
       c.positives::BIGINT AS positives, c.negatives::BIGINT AS negatives,
       CASE WHEN c.positives = 0 OR c.negatives = 0 THEN NULL
            ELSE coalesce(w.wins, 0) / (c.positives * c.negatives) END AS auc
FROM cnt c LEFT JOIN pairs w USING (model_name, code_module, code_presentation, scored_day)
