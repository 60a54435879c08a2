SELECT upload_id, file_path, count(line_no) AS sessions,
       count(*) FILTER (bad_date) AS bad_dates, count(*) FILTER (junk) AS junk_counts,
       min(line_no) FILTER (bad_date OR junk) AS first_bad_line,
       CASE WHEN count(line_no) = 0 THEN 'empty' WHEN bool_or(bad_date OR junk) THEN 'rejected'
            ELSE 'accepted' END AS verdict
FROM uploads FULL JOIN delivered_lines USING (upload_id)
GROUP BY upload_id, file_path
