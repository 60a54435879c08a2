WITH mutual AS (
    SELECT short_id, student_id, bare AS student_name, count(*) AS sessions
    FROM sessions WHERE student_id IS NOT NULL AND bare <> '' GROUP BY short_id, student_id, bare
    QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY count(*) DESC, bare) = 1
        AND row_number() OVER (PARTITION BY bare ORDER BY count(*) DESC, student_id) = 1
)
SELECT *, count(*) OVER (PARTITION BY short_id) AS people FROM mutual QUALIFY people > 1
