-- Class counts of the FFF 2013J behaviour rows (one per registration, at least one per student)
-- with balanced, ratio and fixed (1 / 22) weights.
WITH cohort AS (
    SELECT id_student, CASE WHEN final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM student_info WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
regs AS (
    SELECT id_student, count(*) AS k FROM student_registration
    WHERE id_student IN (SELECT id_student FROM cohort) GROUP BY id_student
),
counts AS (
    SELECT c.label, sum(greatest(coalesce(r.k, 0), 1))::BIGINT AS n_class
    FROM cohort c LEFT JOIN regs r USING (id_student) GROUP BY c.label
)
SELECT label::INTEGER AS label, n_class,
       sum(n_class) OVER () / (2.0 * n_class) AS balanced_weight,
       CASE WHEN label = 0 THEN 1.0
            ELSE sum(n_class) FILTER (WHERE label = 0) OVER () / sum(n_class) FILTER (WHERE label = 1) OVER ()
       END::DOUBLE AS ratio_weight,
       CASE WHEN label = 0 THEN 1.0 ELSE 22.0 END::DOUBLE AS fixed_weight
FROM counts
