SELECT r.category, v.pv, v.fav, v.cart, v.buy
FROM (SELECT DISTINCT category FROM search_requests WHERE length(category) > 0) r
LEFT JOIN category_view v ON r.category = v.category_desc
