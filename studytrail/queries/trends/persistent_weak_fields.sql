WITH islands AS (
    SELECT *, max(week_start) OVER (PARTITION BY student_name, field) AS latest_week,
           row_number() OVER (PARTITION BY student_name, field ORDER BY week_start)
           - row_number() OVER (PARTITION BY student_name, field, gap <= -10 ORDER BY week_start)
               AS island
    FROM weekly_gaps
)
SELECT student_name, field, min(week_start) AS first_week, max(week_start) AS last_week,
       count(*) AS weak_weeks, sum(questions)::BIGINT AS questions,
       max(week_start) = latest_week AS ongoing
FROM islands WHERE gap <= -10
GROUP BY student_name, field, island, latest_week HAVING count(*) >= 3
