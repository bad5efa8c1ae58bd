, firsts AS (
  SELECT user_id, item_id, min(behavior_timestamp) FILTER (behavior_type = 'buy') AS buy_ts
  FROM cleaned_log WHERE behavior_type IN ('pv', 'fav', 'cart', 'buy') GROUP BY 1, 2
), pairs AS (
  SELECT f.user_id, f.item_id, f.buy_ts,
         bool_or(c.behavior_type = 'pv') AS viewed, bool_or(c.behavior_type = 'fav') AS favourited,
         bool_or(c.behavior_type = 'cart') AS carted
  FROM firsts f JOIN cleaned_log c
    ON c.user_id = f.user_id AND c.item_id = f.item_id AND c.behavior_type IN ('pv', 'fav', 'cart', 'buy')
   AND (f.buy_ts IS NULL OR c.behavior_timestamp <= f.buy_ts)
  GROUP BY 1, 2, 3
)
SELECT viewed, favourited, carted, count(*) AS pairs, count(buy_ts) AS bought_pairs,
       count(buy_ts) / CAST(count(*) AS DOUBLE) AS buy_rate
FROM pairs GROUP BY 1, 2, 3
