SELECT topic_partition, msg_offset, user_id, category_id, outcome AS status,
       CASE WHEN outcome = 'applied' THEN 'finished increment for' || category_id || ' ' || user_id
            WHEN outcome = 'no_category' THEN 'No category for id' || category_id END AS message
FROM live_outcomes
