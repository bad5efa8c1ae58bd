SELECT user_id, item_id, category_id, category_desc, behavior_type, behavior_timestamp, behavior_date
FROM enriched_log
