-- Mean score and attempts per student and assessment type, FFF 2013J assessments due by day 28.
SELECT sa.id_student, a.assessment_type, avg(sa.score) AS score_mean, count(*)::BIGINT AS attempts
FROM student_assessment sa JOIN assessments a USING (id_assessment)
WHERE a.code_module = 'FFF' AND a.code_presentation = '2013J' AND a.date <= 28
GROUP BY sa.id_student, a.assessment_type
