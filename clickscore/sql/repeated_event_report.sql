SELECT USRID, EVT_LBL, OCC_TIM, TCH_TYP, count(*) AS copies
FROM raw_log GROUP BY USRID, EVT_LBL, OCC_TIM, TCH_TYP HAVING count(*) >= 2
