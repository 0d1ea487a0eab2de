-- Rows landed at or after 00:00 UTC of the day after their UTC day, per service and day.
WITH ev AS (
  SELECT 'feed' AS service, time, loaded_at FROM feed_actions
  UNION ALL SELECT 'message', time, loaded_at FROM message_actions),
d AS (
  SELECT service, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
         epoch_us(loaded_at) - (CAST(epoch(CAST(time AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) + 86400) * 1000000 AS late_us
  FROM ev)
SELECT service, event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE late_us >= 0) AS BIGINT) AS late_rows,
       CAST(max(CASE WHEN late_us >= 0 THEN late_us // 1000000 END) AS BIGINT) AS max_lateness_seconds
FROM d GROUP BY service, event_date
