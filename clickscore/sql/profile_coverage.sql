SELECT s.USRID, CAST(s.FLAG AS INTEGER) AS FLAG, coalesce(l.n, 0) AS events
FROM spine s LEFT JOIN (SELECT USRID, count(*) AS n FROM log GROUP BY USRID) l USING (USRID)
WHERE s.USRID NOT IN (SELECT USRID FROM profiles)
