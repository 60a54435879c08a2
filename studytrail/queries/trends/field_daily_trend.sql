WITH days AS (
    SELECT field, day AS study_date, sum(q)::BIGINT AS questions,
           round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct,
           count(DISTINCT short_id) AS students
    FROM sessions GROUP BY field, day
)
SELECT days.*, sum(q)::BIGINT AS questions_7d,
       round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_7d_pct,
       count(DISTINCT short_id) AS students_7d
FROM days JOIN sessions ON sessions.field = days.field AND day BETWEEN study_date - 6 AND study_date
GROUP BY ALL
