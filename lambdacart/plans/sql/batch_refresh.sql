SELECT 'user_behavior' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM cleaned_log
UNION ALL SELECT 'category', CAST(count(*) AS BIGINT) FROM category
UNION ALL SELECT 'category_id_desc', CAST(count(*) AS BIGINT) FROM category_map
UNION ALL SELECT 'category_behavior', CAST(count(*) AS BIGINT) FROM enriched_log
UNION ALL SELECT 'category_behavior_sum', CAST(count(*) AS BIGINT) FROM category_counts
UNION ALL SELECT 'user_behavior_count', CAST(count(*) AS BIGINT) FROM user_counts
UNION ALL SELECT 'user_score_merge', CAST(count(*) AS BIGINT) FROM scores
UNION ALL SELECT 'user_behavior_count_score', CAST(count(*) AS BIGINT) FROM profile
