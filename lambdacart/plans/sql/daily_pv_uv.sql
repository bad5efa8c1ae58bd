SELECT day, CAST(count_if(behavior_type = 'pv') AS BIGINT) AS pv, CAST(count(DISTINCT user_id) AS BIGINT) AS uv
FROM cleaned_log GROUP BY day ORDER BY day
