-- Threshold maximising TPR - FPR per model and scoring day (ties: highest threshold).
WITH scored AS (
    SELECT DISTINCT r.model_name, r.code_module, r.code_presentation, r.id_student,
           r.scored_day, r.scored_at, r.p,
           CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM risk_scores r
    JOIN (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
      USING (code_module, code_presentation, id_student)
    WHERE r.p IS NOT NULL
),
dist AS (
    SELECT model_name, scored_day, p, sum(label) AS pos, sum(1 - label) AS neg
    FROM scored GROUP BY ALL
),
tot AS (SELECT model_name, scored_day, sum(pos) AS npos, sum(neg) AS nneg FROM dist GROUP BY ALL),
pts AS (
    SELECT model_name, scored_day, CAST('inf' AS DOUBLE) AS threshold, 0 AS fp, 0 AS tp FROM tot
    UNION ALL
    SELECT model_name, scored_day, p,
           sum(neg) OVER (PARTITION BY model_name, scored_day ORDER BY p DESC),
           sum(pos) OVER (PARTITION BY model_name, scored_day ORDER BY p DESC)
    FROM dist
),
ranked AS (
    SELECT pts.*, t.npos, t.nneg,
           row_number() OVER (PARTITION BY model_name, scored_day
                              ORDER BY tp * t.nneg - fp * t.npos DESC, threshold DESC) AS rn
    FROM pts JOIN tot t USING (model_name, scored_day)
)
SELECT model_name, scored_day, threshold,
       (CASE WHEN npos = 0 THEN NULL ELSE tp / npos END) - (CASE WHEN nneg = 0 THEN NULL ELSE fp / nneg END) AS j,
       (nneg - fp)::BIGINT AS tn, fp::BIGINT AS fp, (npos - tp)::BIGINT AS fn, tp::BIGINT AS tp
FROM ranked WHERE rn = 1
