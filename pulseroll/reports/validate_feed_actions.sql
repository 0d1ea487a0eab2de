-- Feed rows failing a check, with the first failing reason.
SELECT * FROM (
  SELECT *, CASE
    WHEN user_id IS NULL THEN 'null_user_id'
    WHEN post_id IS NULL THEN 'null_post_id'
    WHEN epoch_us(time) - epoch_us(loaded_at) > 86400000000
      OR epoch_us(time) - epoch_us(loaded_at) < -2592000000000 THEN 'bad_time'
    WHEN action IS NULL OR action NOT IN ('like', 'view') THEN 'bad_action'
    WHEN gender IS NULL OR gender NOT IN (0, 1) THEN 'bad_gender'
    WHEN age IS NULL OR age < 0 OR age > 120 THEN 'bad_age'
    WHEN os IS NULL OR os = '' OR regexp_matches(os, '^${white_space}|${white_space}$$') THEN 'bad_os'
  END AS reason
  FROM feed_actions) t
WHERE reason IS NOT NULL
