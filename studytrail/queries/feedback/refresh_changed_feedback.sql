WITH refreshed AS (
    SELECT tidy AS name, field, q, c FROM kept_daily
    UNION ALL
    SELECT bare, field, q, c FROM sessions
    WHERE bare IS NOT NULL AND field IS NOT NULL
      AND day BETWEEN (SELECT min(study_date) FROM daily) AND (SELECT max(study_date) FROM daily)
      AND NOT EXISTS (FROM excluded_students AS entry WHERE entry.student_name = bare)
), averages AS (
    SELECT field, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS school_avg
    FROM refreshed GROUP BY field
), gaps AS (
    SELECT name, field, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) - school_avg AS gap
    FROM refreshed JOIN averages USING (field) GROUP BY name, field, school_avg
), worst_fields AS (
    SELECT name, first(field ORDER BY gap, field) AS new_worst_field
    FROM gaps WHERE gap <= -10 GROUP BY name
), levels AS (
    SELECT name, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS pct,
           CASE WHEN pct >= 70 THEN '優秀' WHEN pct >= 50 THEN '良好'
                WHEN pct >= 35 THEN '要注意' ELSE '要改善' END AS new_level
    FROM refreshed WHERE name IS NOT NULL GROUP BY name
)
SELECT name AS student_name, level AS old_level, new_level, worst.field AS old_worst_field,
       new_worst_field
FROM levels LEFT JOIN worst_fields USING (name) LEFT JOIN profiles ON name = profiles.student_name
WHERE level IS DISTINCT FROM new_level OR worst.field IS DISTINCT FROM new_worst_field
