-- Flagged, rightly flagged and wrongly flagged shares per demographic group, model and scoring day.
WITH scored AS (
    SELECT DISTINCT model_name, code_module, code_presentation, id_student, scored_day, scored_at, p
    FROM risk_scores WHERE p IS NOT NULL
),
matched AS (
    SELECT s.model_name, s.scored_day, i.final_result = 'Fail' AS fail, s.p >= 0.65 AS flag, i.gender, i.region,
           i.highest_education, i.age_band, i.disability,
           CASE WHEN i.imd_band IS NULL THEN 'missing' WHEN i.imd_band = '10-20' THEN '10-20%' ELSE i.imd_band END AS imd_band
    FROM scored s JOIN student_info i USING (code_module, code_presentation, id_student)
),
long AS (
    SELECT model_name, scored_day, fail, flag, 'gender' AS attribute, gender AS group_value FROM matched
    UNION ALL SELECT model_name, scored_day, fail, flag, 'region', region FROM matched
    UNION ALL SELECT model_name, scored_day, fail, flag, 'highest_education', highest_education FROM matched
    UNION ALL SELECT model_name, scored_day, fail, flag, 'imd_band', imd_band FROM matched
    UNION ALL SELECT model_name, scored_day, fail, flag, 'age_band', age_band FROM matched
    UNION ALL SELECT model_name, scored_day, fail, flag, 'disability', disability FROM matched
)
SELECT model_name, scored_day, attribute, group_value, count(*) AS n,
       count(*) FILTER (fail) AS fails, count(*) FILTER (flag) AS flagged,
       avg(flag::INTEGER) FILTER (fail) AS tpr, avg(flag::INTEGER) FILTER (NOT fail) AS fpr
FROM long GROUP BY ALL
