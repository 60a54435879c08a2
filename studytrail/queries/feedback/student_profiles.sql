WITH nested AS (
    SELECT student_name,
           list({field: field, questions: questions, correct: correct, score: score,
                 school_avg: school_avg, gap: gap} ORDER BY field) AS entries
    FROM scores GROUP BY student_name
)
SELECT student_name, student_id, questions, correct, accuracy_pct,
       coalesce(entries, []) AS field_scores,
       coalesce([entry.field FOR entry IN weak], []) AS weak_fields,
       coalesce([entry.field FOR entry IN strong], []) AS strong_fields
FROM profiles LEFT JOIN daily_ids USING (student_name) LEFT JOIN nested USING (student_name)
