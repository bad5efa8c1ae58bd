, b AS (
  SELECT user_id, item_id, min(behavior_timestamp) AS first_buy_ts
  FROM cleaned_log WHERE behavior_type = 'buy' GROUP BY 1, 2
)
SELECT b.user_id, b.item_id, b.first_buy_ts, min(c.behavior_timestamp) AS first_pv_ts,
       b.first_buy_ts - min(c.behavior_timestamp) AS seconds
FROM b LEFT JOIN cleaned_log c
  ON c.user_id = b.user_id AND c.item_id = b.item_id AND c.behavior_type = 'pv'
 AND c.behavior_timestamp <= b.first_buy_ts
GROUP BY b.user_id, b.item_id, b.first_buy_ts
