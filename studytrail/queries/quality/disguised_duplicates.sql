SELECT bare AS student_name, moment AS started_at, field, q AS questions, c AS correct,
       count(*) AS variants, count(DISTINCT [student_id]) AS id_forms,
       count(DISTINCT student_name) AS name_forms
FROM distinct_sessions WHERE bare <> '' AND moment IS NOT NULL AND field IS NOT NULL
GROUP BY bare, moment, field, q, c HAVING count(*) >= 2
