-- Clicks, click rows and distinct active days per enrolment and course week, days up to 28.
SELECT code_module, code_presentation, id_student, floor(date / 7)::INTEGER AS week,
       sum(sum_click)::BIGINT AS clicks, count(*)::BIGINT AS click_rows,
       count(DISTINCT date)::BIGINT AS active_days
FROM student_vle WHERE date <= 28
GROUP BY ALL
