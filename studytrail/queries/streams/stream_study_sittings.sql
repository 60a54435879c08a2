WITH pauses AS (
    SELECT short_id, moment, q, c,
           moment - lag(moment) OVER (PARTITION BY short_id ORDER BY moment) AS pause
    FROM sessions WHERE short_id IS NOT NULL AND moment IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY short_id ORDER BY moment) AS sitting
    FROM pauses
)
SELECT short_id AS student_id, min(moment) AS started_at, max(moment) AS ended_at,
       count(*) AS sessions, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct
FROM numbered GROUP BY short_id, sitting
