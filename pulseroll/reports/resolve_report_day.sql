-- Each requested run with its report day, normalized mode and order of application.
SELECT run_id, as_of, CAST(as_of - INTERVAL 1 DAY AS DATE) AS report_day,
       coalesce(lower(trim(mode)), 'replace_day') AS mode,
       CAST(row_number() OVER (ORDER BY requested_at, run_id) AS BIGINT) AS position
FROM run_requests
