SELECT category_desc, CAST(count(DISTINCT user_id) AS BIGINT) AS users FROM live_applied GROUP BY 1
