SELECT USRID, next_time_mean, next_time_std, next_time_min, next_time_max FROM user_activity
