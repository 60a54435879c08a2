WITH detail AS (
    SELECT period_folder, tidy AS student_name, field,
           sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
           round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct,
           count(*) AS sessions
    FROM cohort WHERE tidy IS NOT NULL AND field IS NOT NULL GROUP BY period_folder, tidy, field
)
SELECT period_folder, student_name, student_id, field, questions, correct, accuracy_pct, sessions
FROM detail LEFT JOIN cohort_ids USING (period_folder, student_name)
