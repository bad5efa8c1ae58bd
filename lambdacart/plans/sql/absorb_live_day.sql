-- The log's buys and those of live events before 2017-12-05, recency measured to that day.
, day_events AS (
  SELECT * FROM live_applied WHERE msg_time < TIMESTAMP '2017-12-05 00:00:00'
), all_buys AS (
  SELECT user_id, day FROM enriched_log WHERE behavior_type = 'buy'
  UNION ALL
  SELECT user_id, CAST(msg_time AS DATE) FROM day_events WHERE buy_val
), day_rf AS (
  SELECT user_id, CAST(DATE '2017-12-05' - max(day) AS INTEGER) AS R, count(*) AS F FROM all_buys GROUP BY user_id
), day_ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY R) AS INTEGER) AS R_rank,
         CAST(dense_rank() OVER (ORDER BY F DESC) AS INTEGER) AS F_rank
  FROM day_rf
), day_counts AS (
  SELECT user_id, sum(pv) AS pv, sum(fav) AS fav, sum(cart) AS cart, sum(buy) AS buy
  FROM (SELECT user_id, pv, fav, cart, buy FROM user_counts
        UNION ALL
        SELECT user_id, pv_val::INT, fav_val::INT, cart_val::INT, buy_val::INT FROM day_events)
  GROUP BY user_id
)
SELECT user_id, pv::BIGINT AS pv, fav::BIGINT AS fav, cart::BIGINT AS cart, buy::BIGINT AS buy,
       R, R_rank, greatest(6 - R_rank, 0)::INTEGER AS R_score, F, F_rank, greatest(6 - F_rank, 0)::INTEGER AS F_score,
       (greatest(6 - R_rank, 0) + greatest(6 - F_rank, 0))::INTEGER AS score
FROM day_ranked JOIN day_counts USING (user_id)
