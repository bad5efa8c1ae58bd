SELECT r.user_id, v.pv, v.fav, v.cart, v.buy, v.R, v.R_rank, v.R_score, v.F, v.F_rank, v.F_score, v.score
FROM (SELECT DISTINCT user_id FROM search_requests WHERE length(user_id) > 0) r
LEFT JOIN user_view v ON r.user_id = v.user_id
