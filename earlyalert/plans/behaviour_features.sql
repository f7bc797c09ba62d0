-- Behaviour features of the FFF 2013J cohort: one row per registration of a cohort
-- student (from any course), early clicks, scores and registration from any course.
WITH cohort AS (
    SELECT id_student, CASE WHEN final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM student_info
    WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
clicks AS (
    SELECT c.id_student, c.date, c.sum_click
    FROM student_vle c
    WHERE c.date <= 28 AND c.id_student IN (SELECT id_student FROM cohort)
),
totals AS (
    SELECT id_student, sum(sum_click) AS total_clicks_4w, count(DISTINCT date) AS active_days_4w
    FROM clicks GROUP BY id_student
),
by_type AS (
    PIVOT (
        SELECT c.id_student, c.sum_click, s.activity_type
        FROM student_vle c JOIN vle s USING (id_site)
        WHERE c.date <= 28
          AND c.id_student IN (SELECT id_student FROM student_info
                               WHERE code_module = 'FFF' AND code_presentation = '2013J')
          AND s.activity_type NOT IN ('sharedsubpage', 'dataplus', 'questionnaire',
                                      'htmlactivity', 'dualpane')
    )
    ON 'resource_clicks_' || activity_type || '_4w' USING sum(sum_click) GROUP BY id_student
),
scores AS (
    SELECT id_student, avg(score) AS avg_score_4w, stddev_samp(score) AS score_std_4w,
           count(score) AS quiz_count_4w
    FROM student_assessment
    WHERE date_submitted <= 28 AND id_student IN (SELECT id_student FROM cohort)
    GROUP BY id_student
),
reg AS (
    SELECT id_student, date_registration,
           coalesce(date_unregistration, 1000) - date_registration AS registration_days
    FROM student_registration
    WHERE id_student IN (SELECT id_student FROM cohort)
)
SELECT
    c.id_student,
    coalesce(t.total_clicks_4w, 0)::BIGINT AS total_clicks_4w,
    coalesce(t.active_days_4w, 0)::BIGINT AS active_days_4w,
    coalesce(t.total_clicks_4w / (t.active_days_4w + 0.00001), 0)::DOUBLE AS click_density_4w,
    coalesce(s.avg_score_4w, 0)::DOUBLE AS avg_score_4w,
    coalesce(s.score_std_4w, 0)::DOUBLE AS score_std_4w,
    coalesce(s.quiz_count_4w, 0)::BIGINT AS quiz_count_4w,
    coalesce(r.date_registration, 0)::INTEGER AS date_registration,
    coalesce(r.registration_days, 0)::INTEGER AS registration_days,
    coalesce(COLUMNS(b.* EXCLUDE (id_student)), 0)::BIGINT,
    c.label::INTEGER AS label
FROM cohort c
LEFT JOIN reg r USING (id_student)
LEFT JOIN totals t USING (id_student)
LEFT JOIN scores s USING (id_student)
LEFT JOIN by_type b USING (id_student)
