WITH levels AS (
    SELECT tidy, week_start, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS pct,
           CASE WHEN pct >= 70 THEN '優秀' WHEN pct >= 50 THEN '良好'
                WHEN pct >= 35 THEN '要注意' ELSE '要改善' END AS level
    FROM kept_daily WHERE tidy IS NOT NULL AND week_start IS NOT NULL GROUP BY tidy, week_start
), moves AS (
    SELECT week_start, coalesce(earlier_level, 'absent') AS from_level,
           coalesce(level, 'absent') AS to_level, count(*) AS students
    FROM levels
    FULL JOIN (SELECT tidy, week_start + 7 AS week_start, level AS earlier_level FROM levels)
        USING (tidy, week_start)
    GROUP BY ALL
)
SELECT *, students / sum(students) OVER (PARTITION BY week_start, from_level) AS share
FROM moves
WHERE week_start > (SELECT min(week_start) FROM levels)
  AND week_start <= (SELECT max(week_start) FROM levels)
