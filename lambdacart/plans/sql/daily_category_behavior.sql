SELECT day, category_desc,
       CAST(count_if(behavior_type = 'pv') AS BIGINT) AS pv, CAST(count_if(behavior_type = 'fav') AS BIGINT) AS fav,
       CAST(count_if(behavior_type = 'cart') AS BIGINT) AS cart, CAST(count_if(behavior_type = 'buy') AS BIGINT) AS buy
FROM enriched_log GROUP BY day, category_desc
