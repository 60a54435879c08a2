WITH both_sides AS (
    SELECT student_id, regexp_replace(tidy, '[ _＿]', '', 'g') AS bare, study_date, field, q, c,
           'existing' AS side
    FROM daily
    UNION ALL
    SELECT student_id, bare, day, field, q, c, 'inserted' FROM sessions
), ids AS (
    SELECT bare, student_id AS chosen_id
    FROM both_sides WHERE student_id IS NOT NULL GROUP BY bare, student_id
    QUALIFY row_number() OVER (PARTITION BY bare ORDER BY count(*) DESC, student_id) = 1
)
SELECT chosen_id AS student_id, bare AS student_name, study_date, field,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct,
       if(count(DISTINCT side) = 2, 'updated', min(side)) AS origin
FROM both_sides LEFT JOIN ids USING (bare)
WHERE bare IS NOT NULL AND study_date IS NOT NULL AND field IS NOT NULL
GROUP BY chosen_id, bare, study_date, field
