-- Distinct active users per UTC day: feed users, senders, receivers and their union.
WITH ids AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id AS id, 'f' AS r FROM feed_actions
  UNION ALL SELECT CAST(time AT TIME ZONE 'UTC' AS DATE), user_id, 's' FROM message_actions
  UNION ALL SELECT CAST(time AT TIME ZONE 'UTC' AS DATE), reciever_id, 'r' FROM message_actions)
SELECT event_date,
       CAST(count(DISTINCT id) FILTER (WHERE r = 'f') AS BIGINT) AS feed_users,
       CAST(count(DISTINCT id) FILTER (WHERE r = 's') AS BIGINT) AS senders,
       CAST(count(DISTINCT id) FILTER (WHERE r = 'r') AS BIGINT) AS receivers,
       CAST(count(DISTINCT id) AS BIGINT) AS active_users
FROM ids GROUP BY event_date
