SELECT chosen_id AS student_id, student_name, field,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct
FROM distinct_sessions JOIN id_of_exact_name USING (student_name)
WHERE field IS NOT NULL GROUP BY chosen_id, student_name, field
