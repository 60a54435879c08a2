SELECT student_name, student_id, questions, correct, accuracy_pct, level,
       coalesce(len(weak), 0) AS weak_count, worst.field AS worst_field, best.field AS best_field,
       coalesce(student_id || '_', '') || replace(student_name, ' ', '_') AS file_key
FROM profiles LEFT JOIN daily_ids USING (student_name)
