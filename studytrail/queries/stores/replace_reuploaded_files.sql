WITH versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_path ORDER BY received_at DESC, upload_id DESC) = 1 AS is_current
    FROM uploads
)
SELECT file_path, max(upload_id) FILTER (is_current) AS upload_id,
       count(DISTINCT upload_id) AS versions, count(line_no) FILTER (is_current) AS sessions,
       coalesce(sum(q) FILTER (is_current), 0)::BIGINT AS questions,
       coalesce(sum(c) FILTER (is_current), 0)::BIGINT AS correct,
       count(line_no) FILTER (NOT is_current) AS replaced_sessions
FROM versions LEFT JOIN delivered_lines USING (upload_id)
GROUP BY file_path
