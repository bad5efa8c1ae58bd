SELECT submission_id, user_id, item_id, category_id,
       coalesce(length(pv) > 0, false) AS pv_val, coalesce(length(fav) > 0, false) AS fav_val,
       coalesce(length(cart) > 0, false) AS cart_val, coalesce(length(buy) > 0, false) AS buy_val
FROM submissions
WHERE length(user_id) > 0 AND length(item_id) > 0 AND length(category_id) > 0
