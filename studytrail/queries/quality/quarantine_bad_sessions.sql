SELECT upload_id, line_no, period_folder,
       concat_ws(',',
           CASE WHEN student_id IS NULL THEN 'no_id' END,
           CASE WHEN bare IS NULL OR bare = '' THEN 'no_name' END,
           CASE WHEN field IS NULL THEN 'no_field' END,
           CASE WHEN date_raw IS NULL THEN 'no_date' END,
           CASE WHEN bad_date THEN 'bad_date' END,
           CASE WHEN junk THEN 'junk_count' END,
           CASE WHEN q < 0 OR c < 0 THEN 'negative_count' END,
           CASE WHEN trunc(c_value) > trunc(q_value) THEN 'correct_over_questions' END) AS reasons,
       student_id, student_name, date_raw, time_raw, field, questions, correct, note
FROM delivered_lines WHERE reasons <> ''
