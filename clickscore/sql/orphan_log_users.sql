SELECT USRID, count(*) AS events, min(OCC_TIM) AS first_time, max(OCC_TIM) AS last_time
FROM log WHERE USRID NOT IN (SELECT USRID FROM spine) GROUP BY USRID
