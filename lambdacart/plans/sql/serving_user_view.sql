SELECT * FROM user_view
