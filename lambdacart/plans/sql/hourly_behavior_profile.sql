SELECT CAST(hour(epoch_ms(behavior_timestamp * 1000)) AS INTEGER) AS hour,
       CAST(count_if(behavior_type = 'pv') AS BIGINT) AS pv, CAST(count_if(behavior_type = 'fav') AS BIGINT) AS fav,
       CAST(count_if(behavior_type = 'cart') AS BIGINT) AS cart, CAST(count_if(behavior_type = 'buy') AS BIGINT) AS buy,
       CAST(count(*) AS BIGINT) AS rows
FROM cleaned_log GROUP BY 1
