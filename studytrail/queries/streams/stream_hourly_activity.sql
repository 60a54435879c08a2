SELECT time_bucket(INTERVAL 30 MINUTE, moment) - to_minutes(earlier) AS window_start, field,
       count(*) AS sessions, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       round_even(sum(c) / nullif(sum(q), 0) * 100 * 10, 0) / 10 AS accuracy_pct
FROM delivered_lines, (VALUES (0), (30)) AS starts(earlier)
WHERE moment IS NOT NULL AND field IS NOT NULL GROUP BY window_start, field
