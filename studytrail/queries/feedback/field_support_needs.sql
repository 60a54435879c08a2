SELECT field, level, count(*) AS students, count(*) FILTER (gap <= -10) AS weak_students,
       count(*) FILTER (gap >= 5) AS strong_students,
       count(*) FILTER (field = worst.field) AS worst_for,
       avg(gap) FILTER (gap <= -10) AS mean_weak_gap
FROM scores JOIN profiles USING (student_name) GROUP BY field, level
