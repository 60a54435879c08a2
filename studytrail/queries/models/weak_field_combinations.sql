WITH RECURSIVE subsets AS (
    SELECT student_name, [field] AS field_set FROM scores WHERE gap <= -10
    UNION ALL
    SELECT student_name, list_append(field_set, field)
    FROM subsets JOIN scores USING (student_name) WHERE gap <= -10 AND field > field_set[-1]
)
SELECT field_set, len(field_set) AS set_size, count(*) AS students,
       count(*) / (SELECT count(*) FROM profiles) AS support
FROM subsets WHERE len(field_set) >= 2 GROUP BY field_set
HAVING count(*) >= 3 AND count(*) * 50 >= (SELECT count(*) FROM profiles)
