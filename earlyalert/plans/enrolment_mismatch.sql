-- Enrolment keys present in only one table, or with outcome and withdrawal in conflict.
WITH info AS (
    SELECT DISTINCT code_module, code_presentation, id_student, final_result FROM student_info
),
reg AS (
    SELECT code_module, code_presentation, id_student,
           bool_or(date_unregistration IS NOT NULL) AS has_unreg
    FROM student_registration GROUP BY ALL
)
SELECT i.code_module, i.code_presentation, i.id_student, 'no_registration' AS issue
FROM info i LEFT JOIN reg r USING (code_module, code_presentation, id_student)
WHERE r.id_student IS NULL
UNION ALL
SELECT r.code_module, r.code_presentation, r.id_student, 'no_info'
FROM reg r LEFT JOIN info i USING (code_module, code_presentation, id_student)
WHERE i.id_student IS NULL
UNION ALL
SELECT DISTINCT code_module, code_presentation, id_student, 'unregistered_not_withdrawn'
FROM info i JOIN reg r USING (code_module, code_presentation, id_student)
WHERE r.has_unreg AND i.final_result IS DISTINCT FROM 'Withdrawn'
UNION ALL
SELECT DISTINCT code_module, code_presentation, id_student, 'withdrawn_no_date'
FROM info i LEFT JOIN reg r USING (code_module, code_presentation, id_student)
WHERE i.final_result = 'Withdrawn' AND NOT coalesce(r.has_unreg, false)
