-- Per report day and metric: the wide total and the totals of the three long blocks.
WITH ua AS (${user_activity}),
wide AS (
  SELECT event_date, sum(likes) AS likes, sum(views) AS views, sum(messages_sent) AS messages_sent,
         sum(users_sent) AS users_sent, sum(messages_received) AS messages_received,
         sum(users_received) AS users_received
  FROM ua WHERE os IS NOT NULL GROUP BY event_date),
block AS (
  SELECT event_date, 'gender' AS b, * EXCLUDE (event_date, gender, os, age) FROM ua
  UNION ALL SELECT event_date, 'os', * EXCLUDE (event_date, gender, os, age) FROM ua WHERE os IS NOT NULL
  UNION ALL SELECT event_date, 'age', * EXCLUDE (event_date, gender, os, age) FROM ua),
long AS (
  SELECT event_date, b, sum(likes) AS likes, sum(views) AS views, sum(messages_sent) AS messages_sent,
         sum(users_sent) AS users_sent, sum(messages_received) AS messages_received,
         sum(users_received) AS users_received
  FROM block GROUP BY event_date, b),
w AS (UNPIVOT wide ON likes, views, messages_sent, users_sent, messages_received, users_received
      INTO NAME metric_name VALUE total),
l AS (UNPIVOT long ON likes, views, messages_sent, users_sent, messages_received, users_received
      INTO NAME metric_name VALUE total),
days AS (SELECT DISTINCT event_date FROM ua),
grid AS (SELECT event_date, metric_name FROM days, (VALUES ('likes'), ('views'), ('messages_sent'),
         ('users_sent'), ('messages_received'), ('users_received')) v(metric_name)),
r AS (
  SELECT g.event_date, g.metric_name,
         CAST(coalesce(max(w.total), 0) AS BIGINT) AS segment_total,
         CAST(coalesce(max(l.total) FILTER (WHERE l.b = 'gender'), 0) AS BIGINT) AS gender_total,
         CAST(coalesce(max(l.total) FILTER (WHERE l.b = 'os'), 0) AS BIGINT) AS os_total,
         CAST(coalesce(max(l.total) FILTER (WHERE l.b = 'age'), 0) AS BIGINT) AS age_total
  FROM grid g
  LEFT JOIN w ON w.event_date = g.event_date AND w.metric_name = g.metric_name
  LEFT JOIN l ON l.event_date = g.event_date AND l.metric_name = g.metric_name
  GROUP BY g.event_date, g.metric_name)
SELECT *, gender_total = age_total AND os_total = segment_total AS consistent FROM r
