SELECT chosen_id AS student_id, bare AS student_name, day AS study_date, field,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct
FROM sessions LEFT JOIN id_of_bare_name USING (bare)
WHERE bare IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
GROUP BY chosen_id, bare, day, field
