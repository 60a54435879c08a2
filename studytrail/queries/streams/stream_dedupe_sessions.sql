SELECT student_id, student_name, date_raw, time_raw, field, q AS questions, c AS correct, note
FROM distinct_sessions
