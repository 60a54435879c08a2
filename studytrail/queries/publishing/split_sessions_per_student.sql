SELECT chosen_id AS student_id,
       translate(min(student_name), ' 　', '__') || '_' || replace(chosen_id, ' ', '') AS file_key,
       count(*) AS sessions, count(DISTINCT student_name) AS spellings,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct
FROM distinct_sessions JOIN id_of_exact_name USING (student_name)
GROUP BY chosen_id
