WITH spellings AS (
    SELECT short_id, solid, count(*) AS frequency
    FROM sessions WHERE short_id IS NOT NULL GROUP BY ALL
)
SELECT short_id AS student_id, chosen_name AS student_name, sum(frequency)::BIGINT AS sessions,
       max(if(solid = chosen_name, frequency, 0)) AS votes, count(solid) AS spellings,
       max(if(solid IS NULL, 0, frequency)) > votes AS kanji_overruled
FROM spellings LEFT JOIN name_of_short_id USING (short_id)
GROUP BY short_id, chosen_name
