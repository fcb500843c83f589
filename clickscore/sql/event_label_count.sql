SELECT USRID, user_click_times AS EVT_LBL_len FROM user_activity
