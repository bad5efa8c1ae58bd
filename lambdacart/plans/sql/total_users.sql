SELECT CAST(count(DISTINCT user_id) AS BIGINT) AS total_users FROM cleaned_log
