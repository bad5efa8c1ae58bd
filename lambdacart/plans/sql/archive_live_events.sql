SELECT topic_partition, msg_offset, msg_time, msg_key, value FROM live_unique
