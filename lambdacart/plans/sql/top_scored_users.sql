SELECT * FROM scores ORDER BY score DESC, user_id LIMIT 5
