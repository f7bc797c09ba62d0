-- Mean cross-entropy of the scores against the fail label, p clipped to [1e-15, 1 - 1e-15].
WITH scored AS (
    SELECT DISTINCT r.model_name, r.code_module, r.code_presentation, r.id_student,
           r.scored_day, r.scored_at, r.p,
           CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM risk_scores r
    JOIN (SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info) i
      USING (code_module, code_presentation, id_student)
    WHERE r.p IS NOT NULL
)
SELECT model_name, scored_day, count(*)::BIGINT AS n,
       avg(-(label * ln(least(greatest(p, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(p, 1e-15), 1 - 1e-15)))) AS log_loss
FROM scored GROUP BY ALL
