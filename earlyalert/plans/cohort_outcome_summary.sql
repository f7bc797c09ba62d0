-- Enrolments, share of the presentation and mean early clicks per presentation and result.
WITH clicks AS (
    SELECT code_module, code_presentation, id_student, sum(sum_click) AS c
    FROM student_vle WHERE date <= 28 GROUP BY ALL
),
per AS (
    SELECT i.code_module, i.code_presentation, i.final_result, count(*) AS enrolments,
           avg(coalesce(c.c, 0))::DOUBLE AS mean_clicks_4w
    FROM student_info i LEFT JOIN clicks c USING (code_module, code_presentation, id_student)
    GROUP BY ALL
)
SELECT code_module, code_presentation, final_result, enrolments::BIGINT AS enrolments,
       enrolments / sum(enrolments) OVER (PARTITION BY code_module, code_presentation) AS share,
       mean_clicks_4w
FROM per
