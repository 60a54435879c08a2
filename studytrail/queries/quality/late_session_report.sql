SELECT period_folder, count(*) AS sessions, count(*) - count(day) AS undated,
       if(starts_on IS NULL, NULL, count(*) FILTER (day < starts_on)) AS before_period,
       if(starts_on IS NULL, NULL, count(*) FILTER (day BETWEEN starts_on AND ends_on))
           AS in_period,
       if(starts_on IS NULL, NULL, count(*) FILTER (day > ends_on)) AS after_period,
       count(*) FILTER (received_at::DATE - day > 7) AS over_a_week,
       median((received_at::DATE - day)::DOUBLE) AS median_delay
FROM sessions LEFT JOIN uploads USING (upload_id) LEFT JOIN report_periods USING (period_folder)
GROUP BY period_folder, starts_on
