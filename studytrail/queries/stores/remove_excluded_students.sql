SELECT period_folder, count(*) FILTER (is_excluded) AS rows_removed,
       count(DISTINCT tidy) FILTER (is_excluded) AS students_removed,
       count(*) FILTER (NOT is_excluded) AS rows_kept,
       sum(if(is_excluded, 0, q))::BIGINT AS questions_kept,
       sum(if(is_excluded, 0, c))::BIGINT AS correct_kept
FROM sessions GROUP BY period_folder
