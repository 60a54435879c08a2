WITH keyed AS (
    FROM cohort WHERE tidy IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
), staged AS (
    SELECT period_folder, 1 AS stage_no, q FROM sessions
    UNION ALL SELECT period_folder, 2, q FROM distinct_in_folder
    UNION ALL SELECT period_folder, 3, q FROM cohort
    UNION ALL SELECT period_folder, 4, q FROM keyed
    UNION ALL SELECT period_folder, 5, sum(q) FROM keyed GROUP BY period_folder, tidy, day, field
), grid AS (
    FROM (SELECT DISTINCT period_folder FROM sessions),
         (VALUES (1, 'loaded'), (2, 'deduplicated'), (3, 'filtered'),
                 (4, 'keyed'), (5, 'rolled_up'))
             AS stages(stage_no, stage)
)
SELECT period_folder, stage_no::BIGINT AS stage_no, stage, count(q) AS row_count,
       coalesce(lag(count(q)) OVER (PARTITION BY period_folder ORDER BY stage_no) - count(q), 0)
           AS removed,
       coalesce(sum(q), 0)::BIGINT AS questions
FROM grid LEFT JOIN staged USING (period_folder, stage_no)
GROUP BY period_folder, stage_no, stage
