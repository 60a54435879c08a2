WITH read AS (
    SELECT period_folder, count(*) AS rows_read,
           count(*) FILTER (bare IS NULL OR day IS NULL OR field IS NULL) AS rows_dropped
    FROM sessions GROUP BY period_folder
), written AS (
    SELECT period_folder, count(DISTINCT (bare, day, field)) AS daily_rows,
           count(DISTINCT bare) AS students, count(DISTINCT chosen_id) AS student_ids,
           sum(q) AS questions, sum(c) AS correct
    FROM sessions LEFT JOIN id_of_bare_name_in_folder USING (period_folder, bare)
    WHERE bare IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
    GROUP BY period_folder
)
SELECT period_folder, starts_on IS NOT NULL AS listed,
       coalesce(rows_read, 0) AS rows_read, coalesce(rows_dropped, 0) AS rows_dropped,
       coalesce(daily_rows, 0) AS daily_rows, coalesce(students, 0) AS students,
       coalesce(student_ids, 0) AS student_ids,
       coalesce(questions, 0)::BIGINT AS questions, coalesce(correct, 0)::BIGINT AS correct
FROM read LEFT JOIN written USING (period_folder) FULL JOIN report_periods USING (period_folder)
