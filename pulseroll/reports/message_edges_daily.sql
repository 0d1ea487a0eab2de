-- Directed sender-to-recipient edges of every UTC day with their message counts.
SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, user_id, reciever_id,
       CAST(count(*) AS BIGINT) AS messages
FROM message_actions
WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL
GROUP BY 1, user_id, reciever_id
