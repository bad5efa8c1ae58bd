SELECT category_desc, CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(count(DISTINCT CASE WHEN behavior_type = 'buy' THEN user_id END) AS BIGINT) AS buyers
FROM enriched_log GROUP BY category_desc
