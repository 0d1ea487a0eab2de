-- Messenger metrics of users who both sent and received on the UTC report days.
WITH m AS (
  SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM message_actions
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'),
sent AS (
  SELECT event_date, user_id, gender, os, age,
         count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM m WHERE user_id IS NOT NULL GROUP BY event_date, user_id, gender, os, age),
recv AS (
  SELECT event_date, reciever_id AS user_id,
         count(user_id) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE reciever_id IS NOT NULL GROUP BY event_date, reciever_id)
SELECT s.event_date, s.user_id, s.gender, s.os, s.age,
       CAST(s.messages_sent AS BIGINT) AS messages_sent, CAST(s.users_sent AS BIGINT) AS users_sent,
       CAST(r.messages_received AS BIGINT) AS messages_received,
       CAST(r.users_received AS BIGINT) AS users_received
FROM sent s JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
