SELECT user_id, R, F FROM rf
