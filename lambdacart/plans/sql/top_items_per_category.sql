SELECT category_desc, CAST(rank AS INTEGER) AS rank, item_id, buys FROM (
  SELECT category_desc, item_id, buys,
         row_number() OVER (PARTITION BY category_desc ORDER BY buys DESC, item_id) AS rank
  FROM (SELECT category_desc, item_id, CAST(count(*) AS BIGINT) AS buys
        FROM enriched_log WHERE behavior_type = 'buy' GROUP BY category_desc, item_id)
) WHERE rank <= 10
