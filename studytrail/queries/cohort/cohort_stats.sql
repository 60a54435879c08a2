SELECT period_folder, count(*) AS students, avg(accuracy_pct) AS mean_pct,
       median(accuracy_pct) AS median_pct,
       max(accuracy_pct) AS max_pct, min(accuracy_pct) AS min_pct,
       first(student_name ORDER BY accuracy_pct DESC, student_name) AS best_student,
       first(student_name ORDER BY accuracy_pct, student_name) AS worst_student
FROM cohort_students GROUP BY period_folder
