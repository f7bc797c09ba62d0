-- Precision, recall, F1-score and support per class plus accuracy and averages, threshold 0.65.
WITH scored AS (
    SELECT DISTINCT r.model_name, r.code_module, r.code_presentation, r.id_student,
           r.scored_day, r.scored_at, r.p,
           CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM risk_scores r
    JOIN (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
      USING (code_module, code_presentation, id_student)
    WHERE r.p IS NOT NULL
),
cm AS (
    SELECT model_name, scored_day,
           count(*) FILTER (WHERE label = 0 AND p < 0.65) AS tn,
           count(*) FILTER (WHERE label = 0 AND p >= 0.65) AS fp,
           count(*) FILTER (WHERE label = 1 AND p < 0.65) AS fn,
           count(*) FILTER (WHERE label = 1 AND p >= 0.65) AS tp
    FROM scored GROUP BY ALL
),
pr AS (
    SELECT *, tn + fp + fn + tp AS n,
           CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
           CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
           CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
           CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1
    FROM cm
),
f AS (
    SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
              CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
              (tn + tp) / n AS acc, (tn + fp) / n AS w0, (fn + tp) / n AS w1
    FROM pr
)
SELECT model_name, scored_day, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1,
       (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT model_name, scored_day, '1', p1, r1, f1, (fn + tp)::BIGINT FROM f
UNION ALL SELECT model_name, scored_day, 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT model_name, scored_day, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2,
                 n::BIGINT FROM f
UNION ALL SELECT model_name, scored_day, 'weighted avg', p0 * w0 + p1 * w1, r0 * w0 + r1 * w1,
                 f0 * w0 + f1 * w1, n::BIGINT FROM f
