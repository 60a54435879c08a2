WITH days AS (
    SELECT DISTINCT short_id, main_name, day
    FROM sessions JOIN main_names USING (short_id) WHERE bare = main_name
), shared AS (
    SELECT short_id, count(*) AS shared_days
    FROM days
    WHERE EXISTS (
        FROM days AS other
        WHERE other.main_name = days.main_name AND other.day = days.day
          AND other.short_id <> days.short_id)
    GROUP BY short_id
)
SELECT short_id AS student_id, main_name AS student_name,
       count(*) OVER (PARTITION BY main_name) AS ids_with_name, main_sessions AS sessions,
       coalesce(shared_days, 0) AS shared_days
FROM main_names LEFT JOIN shared USING (short_id)
QUALIFY ids_with_name > 1
