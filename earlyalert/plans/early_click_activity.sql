-- Early FFF 2013J click rows with their site's activity type (null when the site is unknown).
SELECT c.id_student, c.id_site, c.date, c.sum_click, s.activity_type
FROM student_vle c LEFT JOIN vle s USING (id_site)
WHERE c.code_module = 'FFF' AND c.code_presentation = '2013J' AND c.date <= 28
