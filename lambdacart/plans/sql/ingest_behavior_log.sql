SELECT user_id, item_id, category_id, behavior_type, behavior_timestamp, behavior_date FROM cleaned_log
