SELECT tidy AS student_name, field, sum(q)::BIGINT AS questions,
       sum(c) / nullif(sum(q), 0) * 100 AS score, school_avg, score - school_avg AS gap
FROM sessions JOIN school USING (field)
WHERE tidy IS NOT NULL AND NOT is_excluded AND school.questions > 0
GROUP BY tidy, field, school_avg HAVING sum(q) >= 10 AND gap <= -10
