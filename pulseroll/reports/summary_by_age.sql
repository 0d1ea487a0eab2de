-- Long-form summary of the report day by age; NULL values of age count nowhere here.
SELECT event_date, 'age' AS metric, age AS metric_value,
       CAST(coalesce(sum(likes), 0) AS BIGINT) AS likes,
       CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(coalesce(sum(users_sent), 0) AS BIGINT) AS users_sent,
       CAST(coalesce(sum(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(coalesce(sum(users_received), 0) AS BIGINT) AS users_received
FROM (${user_activity}) ua
WHERE age IS NOT NULL
GROUP BY event_date, age
