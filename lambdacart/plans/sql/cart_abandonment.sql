SELECT user_id, item_id, last_cart_ts FROM (
  SELECT user_id, item_id,
         max(CASE WHEN behavior_type = 'cart' THEN behavior_timestamp END) AS last_cart_ts,
         max(CASE WHEN behavior_type = 'buy' THEN behavior_timestamp END) AS last_buy_ts
  FROM cleaned_log GROUP BY 1, 2
) WHERE last_cart_ts IS NOT NULL AND (last_buy_ts IS NULL OR last_buy_ts < last_cart_ts)
