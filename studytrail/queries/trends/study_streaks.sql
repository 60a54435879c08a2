WITH active AS (
    SELECT DISTINCT short_id, day
    FROM sessions WHERE short_id IS NOT NULL AND isodow(day) <= 5 AND q > 0
), marked AS (
    SELECT *, lag(day) OVER (PARTITION BY short_id ORDER BY day)
              IS DISTINCT FROM day - if(isodow(day) = 1, 3, 1) AS opens
    FROM active
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY short_id ORDER BY day) AS streak FROM marked
), streaks AS (
    SELECT short_id, count(*) AS size, min(day) AS first_day, max(day) AS last_day
    FROM numbered GROUP BY short_id, streak
)
SELECT short_id AS student_id, sum(size)::BIGINT AS active_days, count(*) AS streaks,
       max(size) AS longest_days, first(first_day ORDER BY size DESC, first_day) AS longest_start,
       first(last_day ORDER BY size DESC, first_day) AS longest_end
FROM streaks GROUP BY short_id
