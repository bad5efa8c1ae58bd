SELECT user_id, item_id, category_id, category_desc, behavior_type, behavior_timestamp, behavior_date
FROM enriched_log ORDER BY user_id, item_id, category_id, behavior_type, behavior_timestamp LIMIT 5
