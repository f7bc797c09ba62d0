-- Share of early clicks per activity type for each final result; unlisted sites count in the divisor.
WITH early AS (
    SELECT c.code_module, c.code_presentation, i.final_result, c.id_site, c.sum_click
    FROM student_vle c JOIN student_info i USING (code_module, code_presentation, id_student)
    WHERE c.date <= 28
),
totals AS (
    SELECT code_module, code_presentation, final_result, sum(sum_click) AS total FROM early GROUP BY ALL
)
SELECT e.code_module, e.code_presentation, e.final_result, v.activity_type,
       sum(e.sum_click)::BIGINT AS clicks,
       CASE WHEN any_value(t.total) <> 0 THEN sum(e.sum_click) / any_value(t.total) END AS share
FROM early e
JOIN vle v USING (id_site)
JOIN totals t
  ON t.code_module = e.code_module AND t.code_presentation = e.code_presentation
 AND t.final_result IS NOT DISTINCT FROM e.final_result
GROUP BY e.code_module, e.code_presentation, e.final_result, v.activity_type
