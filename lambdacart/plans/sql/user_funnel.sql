SELECT CAST(count_if(pv > 0) AS BIGINT) AS viewers, CAST(count_if(fav > 0) AS BIGINT) AS favouriters,
       CAST(count_if(cart > 0) AS BIGINT) AS carters, CAST(count_if(buy > 0) AS BIGINT) AS buyers,
       CAST(count_if(pv > 0 AND buy > 0) AS BIGINT) AS view_and_buy
FROM user_counts
