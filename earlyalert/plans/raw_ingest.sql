-- Rows read, kept and rejected (a key column is null) per course extract.
SELECT 'courses' AS table_name, count(*)::BIGINT AS rows_in,
       count(*) FILTER (WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL)::BIGINT AS rows_kept,
       count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL)::BIGINT AS rows_rejected
FROM courses
UNION ALL
SELECT 'assessments', count(*), count(*) FILTER (WHERE id_assessment IS NOT NULL),
       count(*) FILTER (WHERE id_assessment IS NULL)
FROM assessments
UNION ALL
SELECT 'vle', count(*), count(*) FILTER (WHERE id_site IS NOT NULL), count(*) FILTER (WHERE id_site IS NULL)
FROM vle
UNION ALL
SELECT 'student_info', count(*),
       count(*) FILTER (WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL),
       count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL)
FROM student_info
UNION ALL
SELECT 'student_registration', count(*),
       count(*) FILTER (WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL),
       count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL)
FROM student_registration
UNION ALL
SELECT 'student_assessment', count(*),
       count(*) FILTER (WHERE id_assessment IS NOT NULL AND id_student IS NOT NULL),
       count(*) FILTER (WHERE id_assessment IS NULL OR id_student IS NULL)
FROM student_assessment
UNION ALL
SELECT 'student_vle', count(*),
       count(*) FILTER (WHERE code_module IS NOT NULL AND code_presentation IS NOT NULL AND id_student IS NOT NULL
                              AND id_site IS NOT NULL AND date IS NOT NULL),
       count(*) FILTER (WHERE code_module IS NULL OR code_presentation IS NULL OR id_student IS NULL
                              OR id_site IS NULL OR date IS NULL)
FROM student_vle
