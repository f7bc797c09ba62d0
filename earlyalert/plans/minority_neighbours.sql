-- Distances from each distinct failing AAA interaction point to its five nearest other failing
-- rows (copies of the point itself count at distance 0), by brute force over point pairs.
WITH fan AS (
    SELECT coalesce(i.num_of_prev_attempts, 0)::DOUBLE AS x1, coalesce(i.studied_credits, 0)::DOUBLE AS x2,
           coalesce(a.score, 0)::DOUBLE AS x3, v.sum_click::DOUBLE AS x4
    FROM student_info i
    LEFT JOIN student_assessment a ON a.id_student = i.id_student
    JOIN student_vle v
      ON v.code_module = i.code_module AND v.code_presentation = i.code_presentation
     AND v.id_student = i.id_student
    WHERE i.code_module = 'AAA' AND v.date <= 28 AND i.final_result = 'Fail'
),
pts AS (SELECT x1, x2, x3, x4, count(*) AS m FROM fan GROUP BY ALL),
pairs AS (
    SELECT p.x1, p.x2, p.x3, p.x4,
           sqrt((p.x1 - q.x1) ^ 2 + (p.x2 - q.x2) ^ 2 + (p.x3 - q.x3) ^ 2 + (p.x4 - q.x4) ^ 2) AS distance,
           CASE WHEN p.x1 = q.x1 AND p.x2 = q.x2 AND p.x3 = q.x3 AND p.x4 = q.x4 THEN q.m - 1 ELSE q.m END AS w
    FROM pts p CROSS JOIN pts q
),
ranked AS (
    SELECT *, sum(w) OVER (PARTITION BY x1, x2, x3, x4 ORDER BY distance
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS upto
    FROM pairs WHERE w > 0
)
SELECT x1 AS num_of_prev_attempts, x2 AS studied_credits, x3 AS score, x4 AS sum_click,
       r::INTEGER AS rank, distance
FROM ranked, generate_series((upto - w + 1)::BIGINT, least(upto, 5)::BIGINT) AS g(r)
WHERE upto - w + 1 <= 5
