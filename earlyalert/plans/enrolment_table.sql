-- One row per enrolment with its preferred registration row, withdrawal flag and length.
WITH reg AS (
    SELECT code_module, code_presentation, id_student, date_registration, date_unregistration,
           row_number() OVER (PARTITION BY code_module, code_presentation, id_student
                              ORDER BY date_registration ASC NULLS LAST,
                                       date_unregistration ASC NULLS LAST) AS rn
    FROM student_registration
),
info AS (SELECT DISTINCT * FROM student_info)
SELECT i.*, r.date_registration, r.date_unregistration,
       (r.date_unregistration IS NOT NULL)::INTEGER AS has_withdrawn,
       (coalesce(r.date_unregistration, 1000) - r.date_registration)::INTEGER AS registration_days
FROM info i
LEFT JOIN (SELECT * FROM reg WHERE rn = 1) r USING (code_module, code_presentation, id_student)
