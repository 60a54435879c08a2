WITH cells AS (
    SELECT short_id, day, field, dense_rank() OVER (ORDER BY day, field) AS pair_no,
           [sum(q), sum(c), coalesce(round_even(sum(c) / nullif(sum(q), 0) * 100, 0), 0)] AS figures
    FROM sessions WHERE short_id IS NOT NULL AND day IS NOT NULL AND field IS NOT NULL
    GROUP BY short_id, day, field
)
SELECT short_id AS student_id, (pair_no - 1) * 3 + nth AS column_no,
       concat_ws('_', day, field, measure) AS column_label, figures[nth]::BIGINT AS cell
FROM cells, (VALUES (1, '問'), (2, '正'), (3, '率')) AS measures(nth, measure)
