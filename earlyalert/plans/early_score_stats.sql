-- Early score mean, sample deviation and count per FFF 2013J student, over all courses.
WITH ids AS (
    SELECT DISTINCT id_student FROM student_info
    WHERE code_module = 'FFF' AND code_presentation = '2013J'
),
st AS (
    SELECT id_student, avg(score) AS a, stddev_samp(score) AS s, count(score) AS n
    FROM student_assessment WHERE date_submitted <= 28 GROUP BY id_student
)
SELECT i.id_student, coalesce(st.a, 0)::DOUBLE AS avg_score_4w,
       coalesce(st.s, 0)::DOUBLE AS score_std_4w, coalesce(st.n, 0)::BIGINT AS quiz_count_4w
FROM ids i LEFT JOIN st USING (id_student)
