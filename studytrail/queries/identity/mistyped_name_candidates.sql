-- DuckDB measures edit distance in bytes, so each pair's characters are first mapped to ASCII.
WITH variants AS (
    SELECT short_id, bare, main_name, main_sessions, count(*) AS variant_sessions,
           array_to_string(list_distinct(string_split(bare || main_name, '')), '') AS alphabet
    FROM sessions JOIN main_names USING (short_id)
    WHERE bare NOT IN ('', main_name) GROUP BY short_id, bare, main_name, main_sessions
), codes AS (
    SELECT string_agg(chr(code::INT), '') AS ascii FROM range(1, 128) AS numbers(code)
)
SELECT short_id AS student_id, bare AS variant_name, main_name,
       levenshtein(translate(bare, alphabet, ascii), translate(main_name, alphabet, ascii))
           AS distance,
       variant_sessions, main_sessions
FROM variants, codes WHERE distance <= 2
