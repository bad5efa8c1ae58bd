SELECT user_id, category_desc, rows FROM (
  SELECT user_id, category_desc, rows,
         row_number() OVER (PARTITION BY user_id ORDER BY rows DESC, category_desc) AS rn
  FROM (SELECT user_id, category_desc, CAST(count(*) AS BIGINT) AS rows FROM enriched_log GROUP BY 1, 2)
) WHERE rn = 1
