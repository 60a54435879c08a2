WITH totals AS (
    SELECT student_name, chosen_id, field, [sum(q), sum(c)] AS figures
    FROM distinct_sessions JOIN id_of_exact_name USING (student_name)
    WHERE field IS NOT NULL GROUP BY student_name, chosen_id, field
), axis AS (
    SELECT field, nth, field || '_' || measure AS column_label,
           row_number() OVER (ORDER BY nth, field) AS column_no
    FROM (SELECT DISTINCT field FROM totals),
         (VALUES (1, '問題数'), (2, '正答数')) AS measures(nth, measure)
), grid AS (
    FROM (SELECT DISTINCT student_name, chosen_id AS student_id FROM totals), axis
)
SELECT student_name, student_id, column_no, column_label, figures[nth]::BIGINT AS cell
FROM grid LEFT JOIN totals USING (student_name, field)
