SELECT * FROM user_activity
