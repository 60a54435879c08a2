SELECT student_name, field,
       row_number() OVER (PARTITION BY student_name ORDER BY score DESC, field) AS place,
       questions, correct, score, school_avg, gap,
       CASE WHEN gap <= -10 THEN 'weak' WHEN gap >= 5 THEN 'strong' ELSE 'neutral' END AS standing,
       printf('%.1f%%', score) AS score_text, printf('%+.1f%%', gap) AS gap_text
FROM scores
