WITH running AS (
    SELECT tidy, study_date, row_number() OVER so_far AS study_days,
           sum(sum(q)) OVER so_far AS asked, sum(sum(c)) OVER so_far AS solved
    FROM daily WHERE tidy IS NOT NULL AND study_date IS NOT NULL GROUP BY tidy, study_date
    WINDOW so_far AS (PARTITION BY tidy ORDER BY study_date)
)
SELECT tidy AS student_name, milestone, study_date AS reached_on, study_days,
       asked::BIGINT AS questions
FROM running JOIN range(60, 181, 60) AS milestones(milestone) ON solved >= milestone
QUALIFY row_number() OVER (PARTITION BY tidy, milestone ORDER BY study_date) = 1
