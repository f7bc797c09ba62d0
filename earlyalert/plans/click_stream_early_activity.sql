-- Final state of the early-activity stream: per enrolment with a click on or before day 28.
SELECT code_module, code_presentation, id_student,
       sum(sum_click)::BIGINT AS total_clicks_4w, count(DISTINCT date)::BIGINT AS active_days_4w,
       min(date)::INTEGER AS first_day, max(date)::INTEGER AS last_day
FROM student_vle WHERE date <= 28
GROUP BY ALL
