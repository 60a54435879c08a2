SELECT short_id AS student_id, chosen_name AS student_name, count(*) AS sessions,
       sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
       if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS accuracy_pct,
       CASE WHEN accuracy_pct >= 70 THEN '優秀' WHEN accuracy_pct >= 50 THEN '良好'
            WHEN accuracy_pct >= 35 THEN '要注意' ELSE '要改善' END AS level,
       max(day) AS last_day
FROM sessions LEFT JOIN name_of_short_id USING (short_id)
WHERE short_id IS NOT NULL GROUP BY short_id, chosen_name
