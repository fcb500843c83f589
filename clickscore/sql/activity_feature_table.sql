SELECT s.USRID, CAST(s.FLAG AS INTEGER) AS FLAG, p.* EXCLUDE (USRID), a.* EXCLUDE (USRID)
FROM spine s JOIN profile_features p USING (USRID) JOIN user_activity a USING (USRID)
