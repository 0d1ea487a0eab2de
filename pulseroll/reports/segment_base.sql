-- Segment base: the per-user table summed by day and all three dimensions,
-- NULL os kept as a group.
SELECT event_date, gender, os, age,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
FROM (${user_activity}) ua
GROUP BY event_date, gender, os, age
