-- Rows, feature count and positive share of the FFF 2013J behaviour table overall and per part of
-- the stratified 80/20 split; the test quotas follow from the class counts (largest remainder).
WITH cohort AS (
    SELECT id_student, CASE WHEN final_result = 'Fail' THEN 1 ELSE 0 END AS label
    FROM student_info WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
regs AS (
    SELECT id_student, count(*) AS k FROM student_registration
    WHERE id_student IN (SELECT id_student FROM cohort) GROUP BY id_student
),
classes AS (
    SELECT c.label, sum(greatest(coalesce(r.k, 0), 1))::BIGINT AS n_c
    FROM cohort c LEFT JOIN regs r USING (id_student) GROUP BY c.label
),
totals AS (SELECT sum(n_c) AS n, ceil(0.2 * sum(n_c))::BIGINT AS t FROM classes),
base AS (
    SELECT label, n_c, n, t, (t * n_c) // n AS b, (t * n_c) - ((t * n_c) // n) * n AS rem
    FROM classes, totals
),
quota AS (
    SELECT label, n_c, n, t,
           b + CASE WHEN row_number() OVER (ORDER BY rem DESC, label ASC)
                         <= t - sum(b) OVER () THEN 1 ELSE 0 END AS q
    FROM base
),
types AS (
    SELECT count(DISTINCT s.activity_type) AS k
    FROM student_vle c JOIN vle s USING (id_site)
    WHERE c.date <= 28 AND c.id_student IN (SELECT id_student FROM cohort)
      AND s.activity_type NOT IN ('sharedsubpage', 'dataplus', 'questionnaire', 'htmlactivity', 'dualpane')
)
SELECT 'all' AS part, max(n)::BIGINT AS rows, (8 + (SELECT k FROM types))::INTEGER AS features,
       sum(n_c * label) / max(n) AS positive_share
FROM quota
UNION ALL
SELECT 'test', max(t)::BIGINT, (8 + (SELECT k FROM types))::INTEGER, sum(q * label) / max(t) FROM quota
UNION ALL
SELECT 'train', (max(n) - max(t))::BIGINT, (8 + (SELECT k FROM types))::INTEGER,
       sum((n_c - q) * label) / (max(n) - max(t))
FROM quota
