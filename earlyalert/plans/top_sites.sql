-- The ten most-clicked sites of each presentation up to day 28.
WITH per AS (
    SELECT code_module, code_presentation, id_site, sum(sum_click)::BIGINT AS clicks,
           count(DISTINCT id_student)::BIGINT AS students
    FROM student_vle WHERE date <= 28 GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY code_module, code_presentation
                                 ORDER BY clicks DESC, id_site ASC)::INTEGER AS rank
    FROM per
)
SELECT r.code_module, r.code_presentation, r.rank, r.id_site, v.activity_type, r.clicks, r.students
FROM ranked r LEFT JOIN vle v USING (id_site)
WHERE r.rank <= 10
