WITH sides AS (
    SELECT student_name, 'strong' AS side, strong AS entries FROM profiles
    UNION ALL
    SELECT student_name, 'weak', weak FROM profiles
)
SELECT student_name, side, place, coalesce(entries[place].field, '該当なし') AS field,
       entries[place].score AS score, entries[place].gap AS gap
FROM sides, range(1, 4) AS places(place) WHERE place = 1 OR place <= len(entries)
