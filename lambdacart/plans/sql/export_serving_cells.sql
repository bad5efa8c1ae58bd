, cat_cells AS (
  SELECT 'category_behavior_sum' AS store_table, category_desc AS row_key, 'behaviorSum:' || k AS "column",
         unhex(lpad(hex(v), 16, '0')) AS value
  FROM (UNPIVOT (SELECT category_desc, pv, fav, cart, buy FROM category_counts) ON pv, fav, cart, buy INTO NAME k VALUE v)
), user_counter_cells AS (
  SELECT 'user_behavior_count_score' AS store_table, user_id AS row_key, 'info:' || k AS "column",
         unhex(lpad(hex(v), 16, '0')) AS value
  FROM (UNPIVOT (SELECT user_id, pv, fav, cart, buy FROM profile) ON pv, fav, cart, buy INTO NAME k VALUE v)
), user_score_cells AS (
  SELECT 'user_behavior_count_score' AS store_table, user_id AS row_key, 'info:' || k AS "column",
         encode(CAST(v AS VARCHAR)) AS value
  FROM (UNPIVOT (SELECT user_id, CAST(R AS BIGINT) AS R, CAST(R_rank AS BIGINT) AS R_rank,
                        CAST(R_score AS BIGINT) AS R_score, F, CAST(F_rank AS BIGINT) AS F_rank,
                        CAST(F_score AS BIGINT) AS F_score, CAST(score AS BIGINT) AS score FROM profile)
        ON R, R_rank, R_score, F, F_rank, F_score, score INTO NAME k VALUE v)
)
SELECT * FROM cat_cells UNION ALL SELECT * FROM user_counter_cells UNION ALL SELECT * FROM user_score_cells
