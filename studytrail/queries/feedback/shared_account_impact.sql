WITH heavy AS (
    SELECT student_name AS name FROM profiles
    WHERE questions > 5 * (SELECT avg(questions) FROM profiles)
), corrected AS (
    SELECT field, sum(q) AS ordinary, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS corrected_avg
    FROM kept_daily ANTI JOIN heavy ON tidy = name GROUP BY field
)
SELECT field, school.questions, (school.questions - ordinary)::BIGINT AS shared_questions,
       school.school_avg, corrected_avg, count(*) AS students,
       count(*) FILTER ((gap <= -10) <> (score - corrected_avg <= -10)
                        OR (gap >= 5) <> (score - corrected_avg >= 5)) AS standings_changed
FROM scores ANTI JOIN heavy ON student_name = name
JOIN school USING (field) JOIN corrected USING (field)
GROUP BY ALL
