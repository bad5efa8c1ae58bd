SELECT DISTINCT CAST(epoch_ms(epoch * 1000) AS DATE) AS day
FROM raw_rows
WHERE coalesce(complete, false) AND epoch BETWEEN -62135596800 AND 253402300799
ORDER BY day
