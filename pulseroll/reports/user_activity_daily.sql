-- Per-user table of the report days: feed and messenger rows paired per user
-- and day (full outer), profile settled feed-first, gender and age labelled.
WITH f_ev AS (
  SELECT *, CAST(time AT TIME ZONE '${zone}' AS DATE) AS event_date FROM ${feed_source}
  WHERE CAST(time AT TIME ZONE '${zone}' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'),
m_ev AS (
  SELECT *, CAST(time AT TIME ZONE '${zone}' AS DATE) AS event_date FROM ${message_source}
  WHERE CAST(time AT TIME ZONE '${zone}' AS DATE) BETWEEN DATE '${first}' AND DATE '${last}'),
fd AS (
  SELECT event_date, user_id, gender, os, age,
         count(*) FILTER (WHERE action = 'like') AS likes,
         count(*) FILTER (WHERE action = 'view') AS views
  FROM f_ev GROUP BY event_date, user_id, gender, os, age),
sent AS (
  SELECT event_date, user_id, gender, os, age,
         count(reciever_id) AS messages_sent, count(DISTINCT reciever_id) AS users_sent
  FROM m_ev WHERE user_id IS NOT NULL GROUP BY event_date, user_id, gender, os, age),
recv AS (
  SELECT event_date, reciever_id AS user_id,
         count(user_id) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m_ev WHERE reciever_id IS NOT NULL GROUP BY event_date, reciever_id),
md AS (
  SELECT coalesce(s.event_date, r.event_date) AS event_date,
         coalesce(s.user_id, r.user_id) AS user_id, s.gender, s.os, s.age,
         s.messages_sent, s.users_sent, r.messages_received, r.users_received
  FROM sent s ${message_join} recv r ON s.event_date = r.event_date AND s.user_id = r.user_id),
settled AS (
  SELECT coalesce(fd.event_date, md.event_date) AS event_date,
         coalesce(fd.gender, md.gender) AS g, coalesce(fd.os, md.os) AS os,
         coalesce(fd.age, md.age) AS a,
         fd.likes, fd.views, md.messages_sent, md.users_sent,
         md.messages_received, md.users_received
  FROM fd FULL JOIN md ON fd.event_date = md.event_date AND fd.user_id = md.user_id)
SELECT event_date, ${gender_rule} AS gender, os, ${age_rule} AS age,
       CAST(likes AS BIGINT) AS likes, CAST(views AS BIGINT) AS views,
       CAST(messages_sent AS BIGINT) AS messages_sent, CAST(users_sent AS BIGINT) AS users_sent,
       CAST(messages_received AS BIGINT) AS messages_received,
       CAST(users_received AS BIGINT) AS users_received
FROM settled
