SELECT USRID, nullif(EVT_LBL, '') AS EVT_LBL, nullif(OCC_TIM, '') AS OCC_TIM, TCH_TYP FROM train_log
