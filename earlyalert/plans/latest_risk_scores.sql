-- One current score per model and enrolment: latest scored_at, then scored_day, then greatest p.
SELECT model_name, code_module, code_presentation, id_student, scored_day, scored_at, p
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY model_name, code_module, code_presentation, id_student
        ORDER BY scored_at DESC, scored_day DESC, p DESC NULLS LAST) AS rn
    FROM risk_scores
)
WHERE rn = 1
