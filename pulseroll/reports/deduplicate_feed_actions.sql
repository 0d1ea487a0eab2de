-- One copy of each distinct feed row.
SELECT DISTINCT * FROM feed_actions
