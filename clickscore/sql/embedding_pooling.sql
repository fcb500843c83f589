SELECT s.USRID, coalesce(v.a0, 0.0) AS avg_vec_0, coalesce(v.a1, 0.0) AS avg_vec_1
FROM spine s LEFT JOIN (
    SELECT USRID,
           avg(list_sum(list_transform(string_split(EVT_LBL, '-'),
               lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN CAST(t AS DOUBLE) ELSE 0.0 END))) AS a0,
           avg(CAST(len(string_split(EVT_LBL, '-')) AS DOUBLE)) AS a1
    FROM log WHERE EVT_LBL IS NOT NULL GROUP BY USRID
) v USING (USRID)
