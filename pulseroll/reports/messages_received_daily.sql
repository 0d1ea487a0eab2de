-- Recipient side of the messenger extract for the UTC report days.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, reciever_id AS user_id,
       CAST(count(user_id) AS BIGINT) AS messages_received,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users_received
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'
  AND reciever_id IS NOT NULL
GROUP BY 1, reciever_id
