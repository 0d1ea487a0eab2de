-- Messages and senders per UTC day, in total and kept by the inner-join extract.
WITH m AS (SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date FROM message_actions),
sent AS (
  SELECT event_date, user_id, gender, os, age, count(reciever_id) AS messages_sent
  FROM m WHERE user_id IS NOT NULL GROUP BY event_date, user_id, gender, os, age),
recv AS (SELECT DISTINCT event_date, reciever_id AS user_id FROM m WHERE reciever_id IS NOT NULL),
kept AS (
  SELECT s.event_date, sum(s.messages_sent) AS messages_kept, count(DISTINCT s.user_id) AS senders_kept
  FROM sent s JOIN recv r ON s.event_date = r.event_date AND s.user_id = r.user_id
  GROUP BY s.event_date),
totals AS (
  SELECT event_date,
         count(*) FILTER (WHERE user_id IS NOT NULL AND reciever_id IS NOT NULL) AS messages_total,
         count(DISTINCT user_id) AS senders_total
  FROM m GROUP BY event_date)
SELECT t.event_date, CAST(t.messages_total AS BIGINT) AS messages_total,
       CAST(coalesce(k.messages_kept, 0) AS BIGINT) AS messages_kept,
       CAST(t.senders_total AS BIGINT) AS senders_total,
       CAST(coalesce(k.senders_kept, 0) AS BIGINT) AS senders_kept
FROM totals t LEFT JOIN kept k ON t.event_date = k.event_date
