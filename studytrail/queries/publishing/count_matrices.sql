WITH cells AS (
    SELECT week_start, student_id, student_name, study_date, field, sum(q) AS q, sum(c) AS c
    FROM daily
    WHERE student_id IS NOT NULL AND student_name IS NOT NULL
      AND study_date IS NOT NULL AND field IS NOT NULL
    GROUP BY ALL
)
SELECT week_start, student_id, student_name,
       list(coalesce(q, 0)::BIGINT ORDER BY study_date, field) AS questions,
       list(coalesce(c, 0)::BIGINT ORDER BY study_date, field) AS correct
FROM (SELECT DISTINCT week_start, student_id, student_name FROM cells)
JOIN (SELECT DISTINCT week_start, study_date, field FROM cells) USING (week_start)
LEFT JOIN cells USING (week_start, student_id, student_name, study_date, field)
GROUP BY week_start, student_id, student_name
