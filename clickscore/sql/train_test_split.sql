SELECT USRID, CAST(FLAG AS INTEGER) AS FLAG, CASE WHEN FLAG = -1 THEN 'score' ELSE 'train' END AS side FROM spine
