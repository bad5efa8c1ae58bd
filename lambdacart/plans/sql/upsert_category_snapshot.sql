, prev AS (
  SELECT row_key AS category_desc, pv, fav, cart, buy FROM cells_rows WHERE store_table = 'category_behavior_sum'
)
SELECT category_desc, pv, fav, cart, buy, 'new' AS origin FROM category_counts
UNION ALL
SELECT category_desc, pv, fav, cart, buy, 'previous' AS origin FROM prev
WHERE category_desc NOT IN (SELECT category_desc FROM category_counts)
