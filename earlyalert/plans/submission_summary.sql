-- Per assessment: submissions, late and banked ones, mean score and missing scores.
SELECT a.id_assessment, a.code_module, a.code_presentation, a.assessment_type,
       count(s.id_student)::BIGINT AS submissions,
       count(*) FILTER (WHERE s.date_submitted > a.date)::BIGINT AS late,
       count(*) FILTER (WHERE s.is_banked = 1)::BIGINT AS banked,
       avg(s.score) AS mean_score,
       count(*) FILTER (WHERE s.id_student IS NOT NULL AND s.score IS NULL)::BIGINT AS null_scores
FROM assessments a LEFT JOIN student_assessment s USING (id_assessment)
GROUP BY a.id_assessment, a.code_module, a.code_presentation, a.assessment_type
