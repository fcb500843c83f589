SELECT USRID, EVT_LBL, OCC_TIM, TCH_TYP, seq FROM log
