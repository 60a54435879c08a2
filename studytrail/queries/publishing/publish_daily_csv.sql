SELECT row_number() OVER (ORDER BY student_id, study_date, field, student_name, q, c) AS row_no,
       nullif(student_id, '') AS student_id, nullif(student_name, '') AS student_name,
       strftime(study_date, '%Y/%m/%d') AS date_text, nullif(field, '') AS field,
       q AS questions, c AS correct,
       printf('%.1f', round_even(c / nullif(q, 0) * 100 * 10, 0) / 10) AS accuracy_text
FROM daily
