-- Click rows on sites missing from the catalogue, per presentation.
WITH flagged AS (
    SELECT c.*, (c.id_site NOT IN (SELECT id_site FROM vle WHERE id_site IS NOT NULL)) AS orphan
    FROM student_vle c
)
SELECT code_module, code_presentation,
       count(*) FILTER (WHERE orphan)::BIGINT AS orphan_rows,
       sum(sum_click) FILTER (WHERE orphan)::BIGINT AS orphan_clicks,
       count(DISTINCT id_site) FILTER (WHERE orphan)::BIGINT AS orphan_sites,
       count(*) FILTER (WHERE orphan) / count(*) AS share
FROM flagged
GROUP BY code_module, code_presentation
HAVING count(*) FILTER (WHERE orphan) > 0
