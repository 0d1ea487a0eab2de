-- Users with two or more distinct logged profiles in a UTC day, per service.
WITH p AS (
  SELECT DISTINCT 'feed' AS service, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date,
         user_id, gender, os, age FROM feed_actions WHERE user_id IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'message', CAST(time AT TIME ZONE 'UTC' AS DATE), user_id, gender, os, age
  FROM message_actions WHERE user_id IS NOT NULL)
SELECT service, event_date, user_id, CAST(count(*) AS BIGINT) AS profiles
FROM p GROUP BY service, event_date, user_id HAVING count(*) >= 2
