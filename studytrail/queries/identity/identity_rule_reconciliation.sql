WITH owners AS (
    SELECT short_id AS by_id, left(chosen_id, 6) AS by_name,
           by_id IS DISTINCT FROM by_name AS moves, q
    FROM sessions LEFT JOIN id_of_bare_name USING (bare)
), under_id AS (
    SELECT by_id AS student_id, count(*) FILTER (moves) AS lost, sum(q) AS id_total
    FROM owners WHERE by_id IS NOT NULL GROUP BY by_id
), under_name AS (
    SELECT by_name AS student_id, count(*) FILTER (moves) AS gained, sum(q) AS name_total
    FROM owners WHERE by_name IS NOT NULL GROUP BY by_name
)
SELECT student_id, coalesce(gained, 0) AS sessions_gained, coalesce(lost, 0) AS sessions_lost,
       coalesce(id_total, 0)::BIGINT AS questions_by_id,
       coalesce(name_total, 0)::BIGINT AS questions_by_name
FROM under_id FULL JOIN under_name USING (student_id) WHERE gained > 0 OR lost > 0
