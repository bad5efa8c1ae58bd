SELECT category_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM cleaned_log WHERE category_id NOT IN (SELECT category_id FROM category_map)
GROUP BY category_id
