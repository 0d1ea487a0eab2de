-- Long summary of the report day in display order: gender, os, age blocks,
-- values ascending by code point within a block, numbered from 1.
WITH d AS (SELECT * FROM (${user_activity}) ua),
blocks AS (
  SELECT event_date, 'gender' AS metric, gender AS metric_value, 1 AS b, * EXCLUDE (event_date, gender, os, age) FROM d
  UNION ALL SELECT event_date, 'os', os, 2, * EXCLUDE (event_date, gender, os, age) FROM d
  UNION ALL SELECT event_date, 'age', age, 3, * EXCLUDE (event_date, gender, os, age) FROM d),
summed AS (
  SELECT event_date, metric, metric_value, b,
         CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
         CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
         CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
         CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
         CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
         CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
  FROM blocks WHERE metric_value IS NOT NULL GROUP BY event_date, metric, metric_value, b)
SELECT event_date, metric, metric_value, likes, views, messages_sent, users_sent,
       messages_received, users_received,
       CAST(row_number() OVER (ORDER BY event_date, b, metric_value) AS BIGINT) AS position
FROM summed
