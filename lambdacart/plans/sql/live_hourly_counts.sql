SELECT date_trunc('hour', msg_time AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       CAST(count_if(pv_val) AS BIGINT) AS pv, CAST(count_if(fav_val) AS BIGINT) AS fav,
       CAST(count_if(cart_val) AS BIGINT) AS cart, CAST(count_if(buy_val) AS BIGINT) AS buy
FROM live_applied GROUP BY 1
