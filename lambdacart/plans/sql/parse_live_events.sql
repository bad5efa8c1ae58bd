SELECT topic_partition, msg_offset, user_id, item_id, category_id, pv_val, fav_val, cart_val, buy_val, status
FROM live_records
