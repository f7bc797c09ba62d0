-- Click total, distinct active days and click density per enrolment up to day 28.
SELECT code_module, code_presentation, id_student,
       sum(sum_click)::BIGINT AS total_clicks_4w,
       count(DISTINCT date)::BIGINT AS active_days_4w,
       sum(sum_click) / (count(DISTINCT date) + 0.00001) AS click_density_4w
FROM student_vle WHERE date <= 28
GROUP BY code_module, code_presentation, id_student
