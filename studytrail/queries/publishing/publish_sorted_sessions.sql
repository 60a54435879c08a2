SELECT rank() OVER (ORDER BY tidy, date_raw, time_raw) AS sort_rank, tidy AS student_name,
       student_id, date_raw, time_raw, field, q AS questions, c AS correct, note
FROM distinct_sessions WHERE NOT is_excluded
