-- ROC points per model and scoring day, collinear intermediate points dropped.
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
    SELECT model_name, scored_day, CAST('inf' AS DOUBLE) AS threshold, 0 AS fp, 0 AS tp, 0 AS ord
    FROM tot
    UNION ALL
    SELECT model_name, scored_day, p,
           sum(neg) OVER w, sum(pos) OVER w,
           row_number() OVER w
    FROM dist
    WINDOW w AS (PARTITION BY model_name, scored_day ORDER BY p DESC
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
nb AS (
    SELECT *,
           lag(fp) OVER o AS fp_prev, lead(fp) OVER o AS fp_next,
           lag(tp) OVER o AS tp_prev, lead(tp) OVER o AS tp_next
    FROM pts
    WINDOW o AS (PARTITION BY model_name, scored_day ORDER BY ord)
)
SELECT nb.model_name, nb.scored_day, nb.threshold,
       CASE WHEN t.nneg = 0 THEN NULL ELSE nb.fp / t.nneg END AS fpr,
       CASE WHEN t.npos = 0 THEN NULL ELSE nb.tp / t.npos END AS tpr
FROM nb JOIN tot t USING (model_name, scored_day)
WHERE fp_prev IS NULL OR fp_next IS NULL
   OR fp_next - 2 * fp + fp_prev <> 0 OR tp_next - 2 * tp + tp_prev <> 0
