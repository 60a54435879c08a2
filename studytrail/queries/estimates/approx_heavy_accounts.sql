SELECT period_folder, short_id AS student_id, count(*) AS sessions,
       (sum(count(*)) OVER (PARTITION BY period_folder))::BIGINT AS folder_sessions
FROM sessions WHERE short_id IS NOT NULL GROUP BY period_folder, short_id
QUALIFY count(*) * 200 >= folder_sessions
