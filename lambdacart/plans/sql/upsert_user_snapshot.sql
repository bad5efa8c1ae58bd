, prev AS (
  SELECT row_key AS user_id, pv, fav, cart, buy, R, R_rank, R_score, F, F_rank, F_score, score
  FROM cells_rows WHERE store_table = 'user_behavior_count_score'
)
SELECT *, 'new' AS origin FROM profile
UNION ALL
SELECT *, 'previous' AS origin FROM prev WHERE user_id NOT IN (SELECT user_id FROM profile)
