-- Profile features of FFF 2013J students: early clicks by activity type, mean score and attempts
-- per type of assessment due by day 28, withdrawal flag, demographics, fail-or-withdrawn label.
WITH info AS (
    SELECT id_student, gender, region, highest_education, imd_band, age_band,
           num_of_prev_attempts, studied_credits, disability,
           CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS label
    FROM student_info WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
reg AS (
    SELECT id_student, (date_unregistration IS NOT NULL)::INTEGER AS has_withdrawn
    FROM student_registration WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
clicks AS (
    PIVOT (
        SELECT c.id_student, s.activity_type, c.sum_click
        FROM student_vle c JOIN vle s USING (id_site)
        WHERE c.code_module = 'FFF' AND c.code_presentation = '2013J' AND c.date <= 28
    ) ON activity_type USING sum(sum_click) GROUP BY id_student
),
scores AS (
    PIVOT (
        SELECT sa.id_student, a.assessment_type, sa.score
        FROM student_assessment sa JOIN assessments a USING (id_assessment)
        WHERE a.code_module = 'FFF' AND a.code_presentation = '2013J' AND a.date <= 28
    ) ON assessment_type USING avg(score) AS score_mean, count(*) AS attempts GROUP BY id_student
),
named AS (
    SELECT id_student, COLUMNS('(.*)_score_mean') AS 'score_mean_\1', COLUMNS('(.*)_attempts') AS 'attempts_\1'
    FROM scores
),
ids AS (
    SELECT id_student FROM clicks UNION SELECT id_student FROM named
    UNION SELECT id_student FROM reg UNION SELECT id_student FROM info
)
SELECT ids.id_student,
       coalesce(COLUMNS(c.* EXCLUDE (id_student)), 0)::BIGINT,
       coalesce(COLUMNS(n.* EXCLUDE (id_student)), 0),
       coalesce(r.has_withdrawn, 0)::INTEGER AS has_withdrawn,
       coalesce(i.gender, 'missing') AS gender, coalesce(i.region, 'missing') AS region,
       coalesce(i.highest_education, 'missing') AS highest_education,
       coalesce(i.imd_band, 'missing') AS imd_band, coalesce(i.age_band, 'missing') AS age_band,
       coalesce(i.num_of_prev_attempts, 0)::INTEGER AS num_of_prev_attempts,
       coalesce(i.studied_credits, 0)::INTEGER AS studied_credits,
       coalesce(i.disability, 'missing') AS disability,
       coalesce(i.label, 0)::INTEGER AS label
FROM ids
LEFT JOIN clicks c USING (id_student)
LEFT JOIN named n USING (id_student)
LEFT JOIN reg r USING (id_student)
LEFT JOIN info i USING (id_student)
