SELECT short_id AS student_id, day AS study_date, field, count(*) AS sessions,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       coalesce(round_even(sum(c) / nullif(sum(q), 0) * 100, 0), 0)::BIGINT AS accuracy_pct
FROM sessions WHERE short_id IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
GROUP BY short_id, day, field
