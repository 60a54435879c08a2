SELECT upload_id, line_no, period_folder, short_id, tidy AS tidy_name, solid AS solid_name,
       bare AS bare_name, regexp_matches(student_name, '[\x{4e00}-\x{9faf}]') AS has_kanji,
       day AS study_date, field, q AS questions, c AS correct
FROM sessions
