SELECT user_id, R, R_rank, F, F_rank FROM rf_ranked
