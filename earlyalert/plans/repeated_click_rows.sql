-- Exact repeats among click rows, per presentation.
WITH g AS (
    SELECT code_module, code_presentation, id_student, id_site, date, sum_click, count(*) AS m
    FROM student_vle GROUP BY ALL
)
SELECT code_module, code_presentation, sum(m)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows,
       sum(m - 1)::BIGINT AS repeated_rows, sum((m - 1) * sum_click)::BIGINT AS repeated_clicks
FROM g GROUP BY code_module, code_presentation
