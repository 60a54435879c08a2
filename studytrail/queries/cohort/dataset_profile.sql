SELECT count(*) AS row_count, count(DISTINCT student_id) AS students,
       count(DISTINCT study_date) AS study_days, count(DISTINCT field) AS field_count,
       coalesce(list(DISTINCT field ORDER BY field) FILTER (field IS NOT NULL), []) AS field_list
FROM daily_records
