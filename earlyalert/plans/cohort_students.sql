-- Distinct FFF 2013J students with their number of enrolments in other presentations.
WITH ids AS (
    SELECT DISTINCT id_student FROM student_info
    WHERE code_module = 'FFF' AND code_presentation = '2013J'
)
SELECT i.id_student,
       (SELECT count(*) FROM student_info s
        WHERE s.id_student = i.id_student
          AND NOT (s.code_module = 'FFF' AND s.code_presentation = '2013J'))::BIGINT AS other_enrolments
FROM ids i
