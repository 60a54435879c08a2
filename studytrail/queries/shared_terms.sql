-- The terms that every query's SQL builds on. DuckDB only evaluates those a statement uses.
WITH
parsed_sessions AS (
    SELECT *,
           left(student_id, 6) AS short_id,
           trim(regexp_replace(student_name, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS tidy,
           replace(tidy, ' ', '') AS solid,
           [CASE WHEN regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND abs(try_cast(text AS DOUBLE)) < 1e9 THEN try_cast(text AS DOUBLE) END
            FOR text IN [questions, correct]] AS numbers,
           numbers[1] AS q_value,
           numbers[2] AS c_value,
           CASE WHEN left(date_raw, 4) NOT BETWEEN '1678' AND '2261' THEN NULL
                WHEN regexp_full_match(
                    date_raw, '\d{4}/\d\d?/\d\d?( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?)?')
                THEN try_strptime(split_part(date_raw, ' ', 1), '%Y/%m/%d')::DATE
                WHEN regexp_full_match(date_raw, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(date_raw, '%Y-%m-%d')::DATE END AS day,
           CASE WHEN regexp_full_match(time_raw, '([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?')
                THEN try_strptime(time_raw, ['%H:%M', '%H:%M:%S'])::TIME END AS time_of_day
    FROM practice_sessions
),
sessions AS (
    SELECT *,
           replace(replace(solid, '_', ''), '＿', '') AS bare,
           day + time_of_day AS moment,
           coalesce(trunc(q_value), 0)::BIGINT AS q,
           coalesce(trunc(c_value), 0)::BIGINT AS c,
           date_raw IS NOT NULL AND day IS NULL AS bad_date,
           (questions IS NOT NULL AND q_value IS NULL)
               OR (correct IS NOT NULL AND c_value IS NULL) AS junk,
           EXISTS (FROM excluded_students AS entry WHERE entry.student_name = tidy) AS is_excluded,
           [student_id, student_name, date_raw, time_raw, field, note,
            (q_value + 0)::VARCHAR, if(q_value IS NULL, questions, NULL),
            (c_value + 0)::VARCHAR, if(c_value IS NULL, correct, NULL)] AS content
    FROM parsed_sessions
),
delivered_lines AS (SELECT DISTINCT ON (upload_id, line_no) * FROM sessions),
distinct_sessions AS (SELECT DISTINCT ON (content) * FROM sessions),
distinct_in_folder AS (SELECT DISTINCT ON (period_folder, content) * FROM sessions),

id_of_bare_name AS (
    SELECT bare, student_id AS chosen_id
    FROM sessions WHERE student_id IS NOT NULL GROUP BY bare, student_id
    QUALIFY row_number() OVER (PARTITION BY bare ORDER BY count(*) DESC, student_id) = 1
),
id_of_bare_name_in_folder AS (
    SELECT period_folder, bare, student_id AS chosen_id
    FROM sessions WHERE student_id IS NOT NULL AND bare IS NOT NULL
    GROUP BY period_folder, bare, student_id
    QUALIFY row_number() OVER (
        PARTITION BY period_folder, bare ORDER BY count(*) DESC, student_id) = 1
),
id_of_exact_name AS (
    SELECT student_name, student_id AS chosen_id
    FROM distinct_sessions WHERE student_id IS NOT NULL GROUP BY student_name, student_id
    QUALIFY row_number() OVER (PARTITION BY student_name ORDER BY count(*) DESC, student_id) = 1
),
name_of_short_id AS (
    SELECT short_id, solid AS chosen_name
    FROM sessions WHERE solid IS NOT NULL GROUP BY short_id, solid
    QUALIFY row_number() OVER (
        PARTITION BY short_id
        ORDER BY regexp_matches(solid, '[\x{4e00}-\x{9faf}]') DESC, count(*) DESC, solid) = 1
),
main_names AS (
    SELECT short_id, bare AS main_name, count(*) AS main_sessions
    FROM sessions WHERE short_id IS NOT NULL AND bare <> '' GROUP BY short_id, bare
    QUALIFY row_number() OVER (PARTITION BY short_id ORDER BY count(*) DESC, bare) = 1
),

cohort AS (FROM distinct_in_folder WHERE NOT is_excluded),
cohort_ids AS (
    SELECT period_folder, tidy AS student_name, student_id
    FROM cohort WHERE student_id IS NOT NULL GROUP BY period_folder, tidy, student_id
    QUALIFY row_number() OVER (
        PARTITION BY period_folder, tidy ORDER BY count(*) DESC, student_id) = 1
),
cohort_students AS (
    SELECT period_folder, tidy AS student_name, sum(q)::BIGINT AS questions,
           if(sum(q) > 0, round_even(sum(c) / sum(q) * 100 * 10, 0) / 10, 0) AS accuracy_pct
    FROM cohort WHERE tidy IS NOT NULL GROUP BY period_folder, tidy
),

daily AS (
    SELECT *,
           trim(regexp_replace(student_name, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ') AS tidy,
           date_trunc('week', study_date)::DATE AS week_start,
           coalesce(questions, 0) AS q,
           coalesce(correct, 0) AS c
    FROM daily_records
),
kept_daily AS (
    FROM daily WHERE NOT EXISTS (FROM excluded_students AS entry WHERE entry.student_name = tidy)
),
daily_ids AS (
    SELECT tidy AS student_name, student_id
    FROM daily WHERE student_id IS NOT NULL GROUP BY tidy, student_id
    QUALIFY row_number() OVER (PARTITION BY tidy ORDER BY count(*) DESC, student_id) = 1
),
school AS (
    SELECT field, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
           if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS school_avg
    FROM kept_daily WHERE field IS NOT NULL GROUP BY field
),
scores AS (
    SELECT tidy AS student_name, field, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
           if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS score, school_avg, score - school_avg AS gap
    FROM kept_daily JOIN school USING (field) WHERE tidy IS NOT NULL
    GROUP BY tidy, field, school_avg
),
extremes AS (
    SELECT student_name,
           list({field: field, score: score, gap: gap} ORDER BY gap, field)
               FILTER (gap <= -10) AS weak,
           list({field: field, score: score, gap: gap} ORDER BY gap DESC, field)
               FILTER (gap >= 5) AS strong
    FROM scores GROUP BY student_name
),
profiles AS (
    SELECT *, weak[1] AS worst, strong[1] AS best,
           CASE WHEN accuracy_pct >= 70 THEN '優秀' WHEN accuracy_pct >= 50 THEN '良好'
                WHEN accuracy_pct >= 35 THEN '要注意' ELSE '要改善' END AS level,
           CASE WHEN correct >= 180 THEN 'volume_top' WHEN correct >= 120 THEN 'volume_high'
                WHEN correct >= 60 THEN 'volume_mid' ELSE 'volume_low' END AS volume_id
    FROM (
        SELECT tidy AS student_name, sum(q)::BIGINT AS questions, sum(c)::BIGINT AS correct,
               if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS accuracy_pct
        FROM kept_daily WHERE tidy IS NOT NULL GROUP BY tidy
    ) LEFT JOIN extremes USING (student_name)
),
weekly_gaps AS (
    SELECT tidy AS student_name, week_start, field, sum(q)::BIGINT AS questions,
           if(sum(q) > 0, sum(c) / sum(q) * 100, 0) - school_avg AS gap
    FROM kept_daily JOIN (
        SELECT week_start, field, if(sum(q) > 0, sum(c) / sum(q) * 100, 0) AS school_avg
        FROM kept_daily GROUP BY week_start, field
    ) USING (week_start, field)
    WHERE tidy IS NOT NULL GROUP BY tidy, week_start, field, school_avg
)
