SELECT source, USRID, EVT_LBL, OCC_TIM, TCH_TYP,
       CASE WHEN OCC_TIM IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM parsed_log WHERE ts IS NULL
