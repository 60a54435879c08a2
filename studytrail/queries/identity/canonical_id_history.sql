WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY bare ORDER BY period_folder)
              - row_number() OVER (PARTITION BY bare, chosen_id ORDER BY period_folder) AS island
    FROM id_of_bare_name_in_folder
)
SELECT bare AS student_name,
       row_number() OVER (PARTITION BY bare ORDER BY min(period_folder)) AS version_no,
       chosen_id AS student_id, min(period_folder) AS first_folder,
       max(period_folder) AS last_folder, count(*) AS folders,
       row_number() OVER (PARTITION BY bare ORDER BY min(period_folder) DESC) = 1 AS is_current
FROM islands GROUP BY bare, chosen_id, island
