WITH scored AS (
    SELECT tidy, field, sum(c) / sum(q) * 100 AS score
    FROM daily GROUP BY tidy, field HAVING sum(q) >= 10
)
SELECT a.field AS field_a, b.field AS field_b, count(*) AS students,
       CASE WHEN count(DISTINCT a.score) > 1 AND count(DISTINCT b.score) > 1
            THEN corr(a.score, b.score) END AS correlation
FROM scored AS a JOIN scored AS b ON a.tidy = b.tidy AND a.field < b.field
GROUP BY a.field, b.field HAVING count(*) >= 3
