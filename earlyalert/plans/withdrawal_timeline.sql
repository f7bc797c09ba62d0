-- Enrolled, leaving and remaining students per presentation and course week.
WITH weeks AS (
    SELECT code_module, code_presentation,
           unnest(range(0, (floor((module_presentation_length - 1) / 7) + 1)::BIGINT))::INTEGER AS week
    FROM courses
),
counts AS (
    SELECT w.code_module, w.code_presentation, w.week, count(r.id_student) AS everyone,
           count(r.id_student) FILTER (r.date_unregistration IS NULL OR r.date_unregistration >= 7 * w.week) AS enrolled,
           count(r.id_student) FILTER (r.date_unregistration BETWEEN 7 * w.week AND 7 * w.week + 6) AS left_in_week
    FROM weeks w LEFT JOIN student_registration r USING (code_module, code_presentation)
    GROUP BY ALL
)
SELECT code_module, code_presentation, week, enrolled, left_in_week,
       CASE WHEN everyone > 0 THEN (enrolled - left_in_week) / everyone END AS retained_share
FROM counts
