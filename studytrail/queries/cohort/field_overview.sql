WITH fields AS (
    SELECT period_folder, field, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
           round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct,
           count(DISTINCT tidy) AS students
    FROM cohort WHERE field IS NOT NULL GROUP BY period_folder, field
)
SELECT period_folder, field,
       row_number() OVER (PARTITION BY period_folder ORDER BY accuracy_pct, field) AS hardness_rank,
       questions, correct, accuracy_pct, students
FROM fields
