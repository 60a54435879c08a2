SELECT upload_id, line_no, period_folder, student_id, student_name, date_raw, time_raw, field,
       questions, correct, note, count(*) OVER (PARTITION BY content) AS occurrences
FROM sessions
QUALIFY row_number() OVER (PARTITION BY content ORDER BY upload_id, line_no) = 1
