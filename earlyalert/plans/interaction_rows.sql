-- Module AAA fan-out: each enrolment x each submission of the student (any course, any date)
-- x each click of the enrolment up to day 28; identical rows are all kept.
SELECT i.code_presentation, i.id_student,
       coalesce(i.gender, '0') AS gender, coalesce(i.region, '0') AS region,
       coalesce(i.highest_education, '0') AS highest_education, coalesce(i.imd_band, '0') AS imd_band,
       coalesce(i.age_band, '0') AS age_band,
       coalesce(i.num_of_prev_attempts, 0)::INTEGER AS num_of_prev_attempts,
       coalesce(i.studied_credits, 0)::INTEGER AS studied_credits,
       coalesce(i.disability, '0') AS disability,
       coalesce(a.score, 0)::DOUBLE AS score, v.sum_click::INTEGER AS sum_click,
       CASE WHEN i.final_result = 'Fail' THEN 1 ELSE 0 END AS label
FROM student_info i
LEFT JOIN student_assessment a ON a.id_student = i.id_student
JOIN student_vle v
  ON v.code_module = i.code_module AND v.code_presentation = i.code_presentation
 AND v.id_student = i.id_student
WHERE i.code_module = 'AAA' AND v.date <= 28
