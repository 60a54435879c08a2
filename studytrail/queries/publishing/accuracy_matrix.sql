WITH cells AS (
    SELECT week_start, student_id, student_name, study_date, field,
           avg(round_even(c / q * 100 * 10, 0) / 10) AS mean
    FROM daily
    WHERE student_id IS NOT NULL AND student_name IS NOT NULL
      AND study_date IS NOT NULL AND field IS NOT NULL AND q <> 0
    GROUP BY ALL
)
SELECT week_start, student_id, student_name,
       list(coalesce(mean, 0) ORDER BY study_date, field) AS accuracy_pct
FROM (SELECT DISTINCT week_start, student_id, student_name FROM cells)
JOIN (SELECT DISTINCT week_start, study_date, field FROM cells) USING (week_start)
LEFT JOIN cells USING (week_start, student_id, student_name, study_date, field)
GROUP BY week_start, student_id, student_name
