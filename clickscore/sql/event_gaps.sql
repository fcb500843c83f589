SELECT USRID, EVT_LBL, OCC_TIM, TCH_TYP, CAST(gap AS BIGINT) AS next_gap FROM gaps
