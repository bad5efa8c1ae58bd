SELECT u.user_id, u.pv, u.fav, u.cart, u.buy, s.R, s.R_rank, s.R_score, s.F, s.F_rank, s.F_score, s.score
FROM user_counts u LEFT JOIN scores s ON u.user_id = s.user_id
