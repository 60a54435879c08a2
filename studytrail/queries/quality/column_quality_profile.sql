WITH frequencies AS (
    SELECT period_folder, column_name, text, count(*) AS frequency
    FROM practice_sessions UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        student_id, student_name, date_raw, time_raw, field, questions, correct, note))
    GROUP BY ALL
)
SELECT period_folder, column_name, sum(if(text IS NULL, frequency, 0))::BIGINT AS null_count,
       sum(if(regexp_full_match(text, '[\t-\r\x1c-\x1f\x85\p{Z}]*'), frequency, 0))::BIGINT
           AS blank_count,
       count(text) AS distinct_count, max(length(text)) AS max_length,
       first(text ORDER BY frequency DESC, text) FILTER (text IS NOT NULL) AS top_value,
       max(if(text IS NULL, 0, frequency)) AS top_count
FROM frequencies GROUP BY period_folder, column_name
