SELECT user_id, CAST(count(DISTINCT day) AS INTEGER) AS active_days, min(behavior_timestamp) AS first_ts,
       max(behavior_timestamp) AS last_ts, CAST(count(*) AS BIGINT) AS rows
FROM cleaned_log GROUP BY user_id
