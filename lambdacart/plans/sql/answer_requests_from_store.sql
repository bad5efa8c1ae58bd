, routed AS (
  SELECT request_id,
         CASE WHEN length(category) > 0 THEN 'category' WHEN length(user_id) > 0 THEN 'user' ELSE 'none' END AS route,
         CASE WHEN length(category) > 0 THEN category WHEN length(user_id) > 0 THEN user_id END AS lookup_key
  FROM search_requests
), found AS (
  SELECT r.*, s.row_key IS NOT NULL OR d.key IS NOT NULL AS known,
         s.* EXCLUDE (store_table, row_key), d.pv AS dpv, d.fav AS dfav, d.cart AS dcart, d.buy AS dbuy
  FROM routed r
  LEFT JOIN cells_rows s ON s.row_key = r.lookup_key AND s.store_table =
    CASE r.route WHEN 'category' THEN 'category_behavior_sum' WHEN 'user' THEN 'user_behavior_count_score' END
  LEFT JOIN live_totals d ON d.key = r.lookup_key AND d.scope = r.route
)
SELECT request_id, route, lookup_key,
       CASE WHEN known THEN coalesce(pv, 0) + coalesce(dpv, 0) END AS pv,
       CASE WHEN known THEN coalesce(fav, 0) + coalesce(dfav, 0) END AS fav,
       CASE WHEN known THEN coalesce(cart, 0) + coalesce(dcart, 0) END AS cart,
       CASE WHEN known THEN coalesce(buy, 0) + coalesce(dbuy, 0) END AS buy,
       CASE WHEN route = 'user' THEN R END AS R, CASE WHEN route = 'user' THEN R_rank END AS R_rank,
       CASE WHEN route = 'user' THEN R_score END AS R_score, CASE WHEN route = 'user' THEN F END AS F,
       CASE WHEN route = 'user' THEN F_rank END AS F_rank, CASE WHEN route = 'user' THEN F_score END AS F_score,
       CASE WHEN route = 'user' THEN score END AS score
FROM found
