WITH weeks AS (
    SELECT tidy AS student_name, week_start, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
           if(sum(q) > 0, round_even(sum(c) / sum(q) * 100 * 10, 0) / 10, 0) AS accuracy_pct
    FROM daily WHERE tidy IS NOT NULL AND week_start IS NOT NULL GROUP BY tidy, week_start
)
SELECT *, lag(week_start) OVER so_far AS previous_week,
       round(accuracy_pct - lag(accuracy_pct) OVER so_far, 1) AS change_pts,
       (sum(correct) OVER so_far)::BIGINT AS running_correct,
       if(sum(questions) OVER so_far > 0,
          round_even(running_correct / sum(questions) OVER so_far * 100 * 10, 0) / 10,
          0) AS running_pct
FROM weeks WINDOW so_far AS (PARTITION BY student_name ORDER BY week_start)
