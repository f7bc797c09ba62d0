-- Final state of the daily engagement stream: clicks, rows and distinct students per day.
SELECT code_module, code_presentation, date,
       sum(sum_click)::BIGINT AS clicks, count(*)::BIGINT AS click_rows,
       count(DISTINCT id_student)::BIGINT AS students
FROM student_vle
GROUP BY ALL
