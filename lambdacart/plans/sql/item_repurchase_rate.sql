SELECT item_id, CAST(count(*) AS BIGINT) AS buyers, CAST(count_if(n >= 2) AS BIGINT) AS repeat_buyers,
       count_if(n >= 2) / CAST(count(*) AS DOUBLE) AS rate
FROM (SELECT item_id, user_id, count(*) AS n FROM cleaned_log WHERE behavior_type = 'buy' GROUP BY 1, 2)
GROUP BY item_id
