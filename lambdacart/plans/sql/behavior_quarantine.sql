SELECT user_id, item_id, category_id, behavior_type, behavior_timestamp, reason
FROM classified WHERE reason IS NOT NULL
