-- Fail-only and fail-or-withdrawn labels for every enrolment.
SELECT code_module, code_presentation, id_student,
       CASE WHEN final_result = 'Fail' THEN 1 ELSE 0 END AS label_fail,
       CASE WHEN final_result IN ('Fail', 'Withdrawn') THEN 1 ELSE 0 END AS label_at_risk
FROM student_info
