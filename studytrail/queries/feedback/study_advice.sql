WITH fired AS (
    SELECT student_name, 1 AS rule_no, 'advice_basics' AS message_id, '{field}' AS field
    FROM profiles WHERE accuracy_pct < 50
    UNION ALL
    SELECT student_name, 2, 'advice_review', worst.field FROM profiles WHERE len(weak) > 0
    UNION ALL
    SELECT student_name, 3, 'advice_maintain', '{field}' FROM profiles WHERE len(strong) > 0
    UNION ALL
    SELECT student_name, 4, 'advice_habit', '{field}' FROM profiles
)
SELECT student_name, row_number() OVER (PARTITION BY student_name ORDER BY rule_no) AS place,
       message_id, replace(wording, '{field}', field) AS advice
FROM fired LEFT JOIN feedback_messages ON message_key = 'advice.' || message_id
QUALIFY place <= 3
