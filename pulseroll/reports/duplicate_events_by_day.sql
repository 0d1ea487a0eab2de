-- Rows, distinct rows and repeated rows per service and UTC day.
WITH per_row AS (
  SELECT 'feed' AS service, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS n
  FROM feed_actions
  GROUP BY user_id, post_id, action, time, gender, age, os, loaded_at
  UNION ALL
  SELECT 'message', CAST(time AT TIME ZONE 'UTC' AS DATE), count(*)
  FROM message_actions
  GROUP BY user_id, reciever_id, time, gender, age, os, loaded_at)
SELECT service, event_date, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows
FROM per_row GROUP BY service, event_date
