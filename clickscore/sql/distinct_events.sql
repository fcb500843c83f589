SELECT USRID, EVT_LBL_set_len FROM user_activity
