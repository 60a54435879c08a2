WITH active AS (
    SELECT DISTINCT short_id, period_folder, starts_on
    FROM (SELECT short_id, day FROM sessions
          UNION SELECT left(student_id, 6), study_date FROM daily)
    JOIN report_periods ON day BETWEEN starts_on AND ends_on
    WHERE short_id IS NOT NULL
), firsts AS (
    SELECT short_id, first(period_folder ORDER BY starts_on, period_folder) AS first_period
    FROM active GROUP BY short_id
), members AS (
    SELECT *, count(*) OVER (PARTITION BY first_period) AS cohort_size FROM firsts
)
SELECT first_period, period_folder, cohort_size, count(*) AS active_students,
       count(*) / cohort_size AS retention
FROM members JOIN active USING (short_id) GROUP BY first_period, period_folder, cohort_size
