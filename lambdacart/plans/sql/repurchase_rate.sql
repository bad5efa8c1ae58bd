SELECT CASE WHEN count_if(buy > 0) = 0 THEN NULL
            ELSE CAST(count_if(buy > 1) AS DOUBLE) / CAST(count_if(buy > 0) AS DOUBLE) END AS repurchase_rate
FROM user_counts
