-- Likes and views per user and logged profile for the UTC report days.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, os, age,
       CAST(count(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(count(*) FILTER (WHERE action = 'view') AS BIGINT) AS views
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'
GROUP BY 1, user_id, gender, os, age
