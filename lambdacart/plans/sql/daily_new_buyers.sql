SELECT day, CAST(count(*) AS BIGINT) AS new_buyers
FROM (SELECT user_id, min(day) AS day FROM cleaned_log WHERE behavior_type = 'buy' GROUP BY user_id)
GROUP BY day
