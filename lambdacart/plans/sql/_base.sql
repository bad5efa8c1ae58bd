-- Relations shared by the reference queries, over the input tables as views.
-- Window: 2017-11-25 00:00:00 (1511568000) to 2017-12-03 23:59:59 (1512345599) UTC;
-- recency is measured to 2017-12-04.
raw_rows AS (
  SELECT user_id, item_id, category_id, behavior_type, behavior_timestamp,
         length(user_id) > 0 AND length(item_id) > 0 AND length(category_id) > 0
           AND length(behavior_type) > 0 AS complete,
         TRY_CAST(regexp_extract(behavior_timestamp, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS epoch
  FROM behavior_log
), classified AS (
  SELECT *,
         CASE WHEN NOT coalesce(complete, false) THEN 'incomplete'
              WHEN epoch IS NULL THEN 'bad_timestamp'
              WHEN epoch NOT BETWEEN 1511568000 AND 1512345599 THEN 'out_of_window' END AS reason
  FROM raw_rows
), cleaned AS (
  SELECT DISTINCT user_id, item_id, category_id, behavior_type, epoch AS behavior_timestamp
  FROM classified WHERE reason IS NULL
), cleaned_log AS (
  SELECT user_id, item_id, category_id, behavior_type, behavior_timestamp,
         strftime(epoch_ms(behavior_timestamp * 1000), '%Y-%m-%d %H:%M:%S') AS behavior_date,
         CAST(epoch_ms(behavior_timestamp * 1000) AS DATE) AS day
  FROM cleaned
), category_map AS (
  SELECT code AS category_id, max(name) AS category_desc
  FROM category WHERE length(code) > 0 AND length(name) > 0 GROUP BY code
), enriched_log AS (
  SELECT c.user_id, c.item_id, c.category_id, m.category_desc, c.behavior_type,
         c.behavior_timestamp, c.behavior_date, c.day
  FROM cleaned_log c JOIN category_map m ON c.category_id = m.category_id
), user_counts AS (
  SELECT user_id,
         CAST(count_if(behavior_type = 'pv') AS BIGINT) AS pv,
         CAST(count_if(behavior_type = 'fav') AS BIGINT) AS fav,
         CAST(count_if(behavior_type = 'cart') AS BIGINT) AS cart,
         CAST(count_if(behavior_type = 'buy') AS BIGINT) AS buy
  FROM cleaned_log GROUP BY user_id
), category_counts AS (
  SELECT category_desc,
         CAST(count_if(behavior_type = 'pv') AS BIGINT) AS pv,
         CAST(count_if(behavior_type = 'fav') AS BIGINT) AS fav,
         CAST(count_if(behavior_type = 'cart') AS BIGINT) AS cart,
         CAST(count_if(behavior_type = 'buy') AS BIGINT) AS buy
  FROM enriched_log GROUP BY category_desc
), rf AS (
  SELECT user_id, CAST(DATE '2017-12-04' - max(day) AS INTEGER) AS R, CAST(count(*) AS BIGINT) AS F
  FROM enriched_log WHERE behavior_type = 'buy' GROUP BY user_id
), rf_ranked AS (
  SELECT user_id, R, CAST(dense_rank() OVER (ORDER BY R) AS INTEGER) AS R_rank,
         F, CAST(dense_rank() OVER (ORDER BY F DESC) AS INTEGER) AS F_rank
  FROM rf
), scores AS (
  SELECT user_id, R, R_rank,
         CAST(CASE WHEN R_rank BETWEEN 1 AND 5 THEN 6 - R_rank ELSE 0 END AS INTEGER) AS R_score,
         F, F_rank,
         CAST(CASE WHEN F_rank BETWEEN 1 AND 5 THEN 6 - F_rank ELSE 0 END AS INTEGER) AS F_score,
         CAST((CASE WHEN R_rank BETWEEN 1 AND 5 THEN 6 - R_rank ELSE 0 END)
              + (CASE WHEN F_rank BETWEEN 1 AND 5 THEN 6 - F_rank ELSE 0 END) AS INTEGER) AS score
  FROM rf_ranked
), profile AS (
  SELECT u.user_id, u.pv, u.fav, u.cart, u.buy, s.R, s.R_rank, s.R_score, s.F, s.F_rank,
         s.F_score, s.score
  FROM user_counts u JOIN scores s ON u.user_id = s.user_id
), live_unique AS (
  SELECT DISTINCT topic_partition, msg_offset, msg_time, msg_key, value FROM live_events
), live_valid AS (
  SELECT topic_partition, msg_offset, msg_time,
         CASE WHEN coalesce(json_valid(value), false) THEN value END AS value
  FROM live_unique
), live_parsed AS (
  SELECT topic_partition, msg_offset, msg_time,
         coalesce(json_type(value) = 'OBJECT', false)
         AND coalesce((json_type(value, '$.user_id') = 'VARCHAR' AND length(json_extract_string(value, '$.user_id')) > 0)
                      OR json_type(value, '$.user_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
         AND coalesce((json_type(value, '$.item_id') = 'VARCHAR' AND length(json_extract_string(value, '$.item_id')) > 0)
                      OR json_type(value, '$.item_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
         AND coalesce((json_type(value, '$.category_id') = 'VARCHAR' AND length(json_extract_string(value, '$.category_id')) > 0)
                      OR json_type(value, '$.category_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
         AND coalesce(json_type(value, '$.pv_val') IN ('BOOLEAN', 'NULL'), true)
         AND coalesce(json_type(value, '$.fav_val') IN ('BOOLEAN', 'NULL'), true)
         AND coalesce(json_type(value, '$.cart_val') IN ('BOOLEAN', 'NULL'), true)
         AND coalesce(json_type(value, '$.buy_val') IN ('BOOLEAN', 'NULL'), true) AS ok,
         value
  FROM live_valid
), live_records AS (
  SELECT topic_partition, msg_offset, msg_time,
         CASE WHEN ok THEN json_extract_string(value, '$.user_id') END AS user_id,
         CASE WHEN ok THEN json_extract_string(value, '$.item_id') END AS item_id,
         CASE WHEN ok THEN json_extract_string(value, '$.category_id') END AS category_id,
         CASE WHEN ok THEN coalesce(json_extract_string(value, '$.pv_val') = 'true', false) END AS pv_val,
         CASE WHEN ok THEN coalesce(json_extract_string(value, '$.fav_val') = 'true', false) END AS fav_val,
         CASE WHEN ok THEN coalesce(json_extract_string(value, '$.cart_val') = 'true', false) END AS cart_val,
         CASE WHEN ok THEN coalesce(json_extract_string(value, '$.buy_val') = 'true', false) END AS buy_val,
         CASE WHEN ok THEN 'ok' ELSE 'reject' END AS status
  FROM live_parsed
), live_outcomes AS (
  SELECT r.*, m.category_desc,
         CASE WHEN r.status = 'reject' THEN 'rejected'
              WHEN m.category_desc IS NULL THEN 'no_category'
              WHEN NOT (r.pv_val OR r.fav_val OR r.cart_val OR r.buy_val) THEN 'no_flags'
              ELSE 'applied' END AS outcome
  FROM live_records r LEFT JOIN category_map m ON r.category_id = m.category_id
), live_applied AS (
  SELECT * FROM live_outcomes WHERE outcome = 'applied'
), live_totals AS (
  SELECT 'category' AS scope, category_desc AS key,
         CAST(count_if(pv_val) AS BIGINT) AS pv, CAST(count_if(fav_val) AS BIGINT) AS fav,
         CAST(count_if(cart_val) AS BIGINT) AS cart, CAST(count_if(buy_val) AS BIGINT) AS buy
  FROM live_applied GROUP BY category_desc
  UNION ALL
  SELECT 'user' AS scope, user_id AS key,
         CAST(count_if(pv_val) AS BIGINT) AS pv, CAST(count_if(fav_val) AS BIGINT) AS fav,
         CAST(count_if(cart_val) AS BIGINT) AS cart, CAST(count_if(buy_val) AS BIGINT) AS buy
  FROM live_applied GROUP BY user_id
), category_view AS (
  SELECT coalesce(b.category_desc, d.key) AS category_desc,
         CAST(coalesce(b.pv, 0) + coalesce(d.pv, 0) AS BIGINT) AS pv,
         CAST(coalesce(b.fav, 0) + coalesce(d.fav, 0) AS BIGINT) AS fav,
         CAST(coalesce(b.cart, 0) + coalesce(d.cart, 0) AS BIGINT) AS cart,
         CAST(coalesce(b.buy, 0) + coalesce(d.buy, 0) AS BIGINT) AS buy
  FROM category_counts b FULL JOIN (SELECT * FROM live_totals WHERE scope = 'category') d
    ON b.category_desc = d.key
), user_view AS (
  SELECT coalesce(b.user_id, d.key) AS user_id,
         CAST(coalesce(b.pv, 0) + coalesce(d.pv, 0) AS BIGINT) AS pv,
         CAST(coalesce(b.fav, 0) + coalesce(d.fav, 0) AS BIGINT) AS fav,
         CAST(coalesce(b.cart, 0) + coalesce(d.cart, 0) AS BIGINT) AS cart,
         CAST(coalesce(b.buy, 0) + coalesce(d.buy, 0) AS BIGINT) AS buy,
         b.R, b.R_rank, b.R_score, b.F, b.F_rank, b.F_score, b.score
  FROM profile b FULL JOIN (SELECT * FROM live_totals WHERE scope = 'user') d ON b.user_id = d.key
), answers AS (
  SELECT q.request_id, q.route, q.lookup_key,
         coalesce(c.pv, u.pv) AS pv, coalesce(c.fav, u.fav) AS fav,
         coalesce(c.cart, u.cart) AS cart, coalesce(c.buy, u.buy) AS buy,
         u.R, u.R_rank, u.R_score, u.F, u.F_rank, u.F_score, u.score
  FROM (SELECT request_id,
               CASE WHEN length(category) > 0 THEN 'category'
                    WHEN length(user_id) > 0 THEN 'user' ELSE 'none' END AS route,
               CASE WHEN length(category) > 0 THEN category
                    WHEN length(user_id) > 0 THEN user_id END AS lookup_key
        FROM search_requests) q
  LEFT JOIN category_view c ON q.route = 'category' AND q.lookup_key = c.category_desc
  LEFT JOIN user_view u ON q.route = 'user' AND q.lookup_key = u.user_id
), cells_latest AS (
  SELECT store_table, row_key, "column", arg_max(value, cell_time) AS value,
         substr("column", strpos("column", ':') + 1) AS q
  FROM serving_cells GROUP BY store_table, row_key, "column"
), cells_decoded AS (
  SELECT store_table, row_key, q,
         CASE WHEN octet_length(value) = 8 THEN
           CAST(CAST(CAST(('0x' || hex(value)) AS UBIGINT) AS HUGEINT)
                - CASE WHEN CAST(('0x' || hex(value)) AS UBIGINT) >= CAST(9223372036854775808 AS UBIGINT)
                       THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS BIGINT) END AS counter,
         CASE WHEN regexp_full_match(hex(value), '(2D)?(3[0-9])+') THEN decode(value) END AS txt
  FROM cells_latest
), cells_rows AS (
  SELECT store_table, row_key,
         max(CASE WHEN q = 'pv' THEN counter END) AS pv,
         max(CASE WHEN q = 'fav' THEN counter END) AS fav,
         max(CASE WHEN q = 'cart' THEN counter END) AS cart,
         max(CASE WHEN q = 'buy' THEN counter END) AS buy,
         max(CASE WHEN q = 'R' THEN TRY_CAST(txt AS INTEGER) END) AS R,
         max(CASE WHEN q = 'R_rank' THEN TRY_CAST(txt AS INTEGER) END) AS R_rank,
         max(CASE WHEN q = 'R_score' THEN TRY_CAST(txt AS INTEGER) END) AS R_score,
         max(CASE WHEN q = 'F' THEN TRY_CAST(txt AS BIGINT) END) AS F,
         max(CASE WHEN q = 'F_rank' THEN TRY_CAST(txt AS INTEGER) END) AS F_rank,
         max(CASE WHEN q = 'F_score' THEN TRY_CAST(txt AS INTEGER) END) AS F_score,
         max(CASE WHEN q = 'score' THEN TRY_CAST(txt AS INTEGER) END) AS score
  FROM cells_decoded GROUP BY store_table, row_key
)
