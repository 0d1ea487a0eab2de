-- Stored rows per service and UTC event date after landing both event tables.
SELECT 'feed' AS service, CAST(time AT TIME ZONE 'UTC' AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows
FROM feed_actions GROUP BY 2
UNION ALL
SELECT 'message', CAST(time AT TIME ZONE 'UTC' AS DATE), CAST(count(*) AS BIGINT)
FROM message_actions GROUP BY 2
