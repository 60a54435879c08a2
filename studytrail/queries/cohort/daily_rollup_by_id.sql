SELECT short_id AS student_id, chosen_name AS student_name, day AS study_date, field,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       coalesce(round_even(sum(c) / nullif(sum(q), 0) * 100, 0), 0)::BIGINT AS accuracy_pct
FROM sessions LEFT JOIN name_of_short_id USING (short_id)
WHERE short_id IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
GROUP BY short_id, chosen_name, day, field
