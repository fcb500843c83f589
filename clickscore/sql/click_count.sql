SELECT USRID, user_click_times FROM user_activity
