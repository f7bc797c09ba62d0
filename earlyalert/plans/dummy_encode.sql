-- Drop-first dummies of the AAA interaction rows' categoricals ('0' is the first level when present).
WITH fan AS (
    SELECT coalesce(i.gender, '0') AS gender, coalesce(i.region, '0') AS region,
           coalesce(i.highest_education, '0') AS highest_education,
           coalesce(i.imd_band, '0') AS imd_band, coalesce(i.age_band, '0') AS age_band,
           coalesce(i.disability, '0') AS disability
    FROM student_info i
    LEFT JOIN student_assessment a ON a.id_student = i.id_student
    JOIN student_vle v
      ON v.code_module = i.code_module AND v.code_presentation = i.code_presentation
     AND v.id_student = i.id_student
    WHERE i.code_module = 'AAA' AND v.date <= 28
),
stacked AS (
    SELECT 'gender' AS column_name, gender AS level FROM fan
    UNION ALL SELECT 'region', region FROM fan
    UNION ALL SELECT 'highest_education', highest_education FROM fan
    UNION ALL SELECT 'imd_band', imd_band FROM fan
    UNION ALL SELECT 'age_band', age_band FROM fan
    UNION ALL SELECT 'disability', disability FROM fan
),
counts AS (SELECT column_name, level, count(*) AS rows_with_level FROM stacked GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY (level <> '0'), level) AS pos
    FROM counts
)
SELECT column_name || '_' || level AS dummy, column_name, level, rows_with_level::BIGINT AS rows_with_level
FROM ranked WHERE pos > 1
