-- Sender side of the messenger extract for the UTC report days.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, gender, os, age,
       CAST(count(reciever_id) AS BIGINT) AS messages_sent,
       CAST(count(DISTINCT reciever_id) AS BIGINT) AS users_sent
FROM message_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'
  AND user_id IS NOT NULL
GROUP BY 1, user_id, gender, os, age
