WITH entries AS (
    SELECT student_name AS entry, count(*) AS times_listed,
           regexp_replace(student_name, '[\t-\r\x1c-\x1f\x85\p{Z}_＿]', '', 'g') AS bare_entry
    FROM excluded_students WHERE student_name IS NOT NULL GROUP BY student_name
)
SELECT entry, times_listed,
       (SELECT count(*) FROM sessions WHERE tidy = entry) AS rows_matched,
       (SELECT count(*) FROM sessions WHERE bare = bare_entry AND NOT is_excluded) AS rows_missed,
       (SELECT count(DISTINCT tidy) FROM sessions WHERE bare = bare_entry AND NOT is_excluded)
           AS missed_spellings
FROM entries
