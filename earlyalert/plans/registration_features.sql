-- Enrolment length and withdrawal flag for every registration row.
SELECT code_module, code_presentation, id_student, date_registration,
       (coalesce(date_unregistration, 1000) - date_registration)::INTEGER AS registration_days,
       (date_unregistration IS NOT NULL)::INTEGER AS has_withdrawn
FROM student_registration
