SELECT * FROM user_counts ORDER BY buy DESC, user_id
