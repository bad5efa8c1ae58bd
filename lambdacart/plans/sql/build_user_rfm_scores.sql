, buys AS (
  SELECT user_id, item_id, behavior_timestamp AS second FROM enriched_log WHERE behavior_type = 'buy'
), prices AS (
  SELECT item_id, epoch_us(valid_from) AS starts, arg_max(price_cents, price_id) AS price_cents
  FROM item_prices WHERE price_cents IS NOT NULL GROUP BY ALL
), money AS (
  SELECT b.user_id, CAST(coalesce(sum(p.price_cents), 0) AS BIGINT) AS M
  FROM buys b ASOF LEFT JOIN prices p ON b.item_id = p.item_id AND b.second * 1000000 >= p.starts
  GROUP BY b.user_id
), ranked AS (
  SELECT *, CAST(dense_rank() OVER (ORDER BY M DESC) AS INTEGER) AS M_rank FROM money
)
SELECT s.user_id, s.R, s.F, r.M, r.M_rank, s.R_score, s.F_score,
       CAST(greatest(6 - M_rank, 0) AS INTEGER) AS M_score, CAST(s.score + greatest(6 - M_rank, 0) AS INTEGER) AS score
FROM scores s JOIN ranked r USING (user_id)
