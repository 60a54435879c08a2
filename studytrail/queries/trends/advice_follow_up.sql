WITH advised AS (
    SELECT student_name, week_start, first(field ORDER BY gap, field) AS field
    FROM weekly_gaps WHERE gap <= -10 GROUP BY student_name, week_start
), practised_next AS (
    SELECT student_name, week_start - 7 AS week_start, field, questions, gap
    FROM weekly_gaps WHERE questions > 0
)
SELECT week_start, field, count(*) AS advised, count(gap) AS followed,
       count(*) FILTER (gap > -10) AS recovered,
       coalesce(sum(questions), 0)::BIGINT AS next_questions
FROM advised LEFT JOIN practised_next USING (student_name, week_start, field)
GROUP BY week_start, field
