SELECT USRID, TCH_TYP FROM user_activity
