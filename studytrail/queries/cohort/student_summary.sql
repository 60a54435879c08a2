WITH activity AS (
    SELECT period_folder, tidy AS student_name, sum(c)::BIGINT AS correct, count(*) AS sessions,
           count(DISTINCT field) AS field_count,
           min(day) FILTER (regexp_full_match(date_raw, '[0-9/]+')) AS first_day,
           max(day) FILTER (regexp_full_match(date_raw, '[0-9/]+')) AS last_day
    FROM cohort GROUP BY period_folder, tidy
), qualifying AS (
    SELECT period_folder, tidy AS student_name, field,
           round_even(sum(c) / sum(q) * 100 * 10, 0) / 10 AS pct
    FROM cohort WHERE field IS NOT NULL GROUP BY period_folder, tidy, field HAVING sum(q) >= 10
), ends AS (
    SELECT period_folder, student_name,
           first(field ORDER BY pct, field) AS weakest, min(pct) AS lowest,
           first(field ORDER BY pct DESC, field) AS strongest, max(pct) AS highest
    FROM qualifying GROUP BY period_folder, student_name
)
SELECT period_folder, student_name, student_id, questions, correct, accuracy_pct, field_count,
       coalesce(weakest, 'N/A') AS weakest_field, coalesce(lowest, 0) AS weakest_pct,
       coalesce(strongest, 'N/A') AS strongest_field, coalesce(highest, 0) AS strongest_pct,
       coalesce(strftime(first_day, '%m/%d〜') || strftime(last_day, '%m/%d'), 'N/A〜N/A')
           AS study_period,
       sessions
FROM cohort_students JOIN activity USING (period_folder, student_name)
LEFT JOIN cohort_ids USING (period_folder, student_name)
LEFT JOIN ends USING (period_folder, student_name)
