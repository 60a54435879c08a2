SELECT period_folder, ranking,
       row_number() OVER (
           PARTITION BY period_folder, ranking
           ORDER BY direction * accuracy_pct, student_name) AS place,
       student_name, accuracy_pct, questions
FROM cohort_students, (VALUES ('top', -1), ('bottom', 1)) AS rankings(ranking, direction)
QUALIFY place <= 10
