-- Long summary of the report days: the gender, os and age blocks, each summed
-- from the per-user table on its own, stacked with no grand total.
WITH ua AS (${user_activity}),
blocks AS (
  SELECT event_date, 'gender' AS metric, gender AS metric_value, * EXCLUDE (event_date, gender, os, age) FROM ua
  UNION ALL
  SELECT event_date, 'os', os, * EXCLUDE (event_date, gender, os, age) FROM ua
  UNION ALL
  SELECT event_date, 'age', age, * EXCLUDE (event_date, gender, os, age) FROM ua)
SELECT event_date, metric, metric_value,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
FROM blocks
WHERE metric_value IS NOT NULL
GROUP BY event_date, metric, metric_value
