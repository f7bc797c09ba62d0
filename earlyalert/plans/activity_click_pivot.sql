-- Early FFF 2013J clicks per student and activity type (known sites only), zero cells included.
WITH typed AS (
    SELECT c.id_student, s.activity_type, c.sum_click
    FROM student_vle c JOIN vle s USING (id_site)
    WHERE c.code_module = 'FFF' AND c.code_presentation = '2013J' AND c.date <= 28
),
students AS (SELECT DISTINCT id_student FROM typed),
types AS (SELECT DISTINCT activity_type FROM typed),
sums AS (SELECT id_student, activity_type, sum(sum_click) AS clicks FROM typed GROUP BY ALL)
SELECT s.id_student, t.activity_type, coalesce(x.clicks, 0)::BIGINT AS clicks
FROM students s CROSS JOIN types t
LEFT JOIN sums x ON x.id_student = s.id_student AND x.activity_type = t.activity_type
