-- Wide summaries of the days touched by late rows landed at or after the cutoff.
WITH touched AS (
  SELECT DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE) AS d FROM (
    SELECT time, loaded_at FROM feed_actions UNION ALL SELECT time, loaded_at FROM message_actions) e
  WHERE loaded_at >= TIMESTAMPTZ '${cutoff}'
    AND loaded_at >= CAST(CAST(time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC')
SELECT event_date, gender, os, age,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
FROM (${user_activity}) ua
WHERE os IS NOT NULL AND event_date IN (SELECT d FROM touched)
GROUP BY event_date, gender, os, age
