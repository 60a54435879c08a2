SELECT bare AS student_name, chosen_id AS student_id, count(*) AS sessions,
       count(*) FILTER (sessions.student_id = chosen_id) AS votes,
       count(DISTINCT sessions.student_id) AS distinct_ids,
       count(*) FILTER (sessions.student_id <> chosen_id) AS rewritten,
       count(chosen_id) FILTER (sessions.student_id IS NULL) AS filled
FROM sessions LEFT JOIN id_of_bare_name USING (bare)
WHERE bare IS NOT NULL GROUP BY bare, chosen_id
