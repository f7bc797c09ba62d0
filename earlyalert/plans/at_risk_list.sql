-- Enrolments whose latest day-28 forest_v1 score is at least 0.65, with outreach demographics.
WITH latest AS (
    SELECT code_module, code_presentation, id_student, p
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY code_module, code_presentation, id_student
            ORDER BY scored_at DESC, p DESC) AS rn
        FROM risk_scores
        WHERE model_name = 'forest_v1' AND scored_day = 28 AND p IS NOT NULL
    )
    WHERE rn = 1
)
SELECT l.code_module, l.code_presentation, l.id_student, l.p, i.region, i.imd_band, i.age_band,
       i.disability
FROM latest l
JOIN (SELECT DISTINCT code_module, code_presentation, id_student, region, imd_band, age_band,
             disability FROM student_info) i
  USING (code_module, code_presentation, id_student)
WHERE l.p >= 0.65
