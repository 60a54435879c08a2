WITH compared AS (
    SELECT field, student_name, questions, round_even(score * 10, 0) / 10 AS accuracy_pct
    FROM scores WHERE questions >= 10
)
SELECT *, count(*) OVER (PARTITION BY field) AS students,
       rank() OVER (PARTITION BY field ORDER BY accuracy_pct DESC) AS place,
       100 * count(*) OVER (PARTITION BY field ORDER BY accuracy_pct) / students AS percentile_pct
FROM compared
