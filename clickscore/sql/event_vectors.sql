SELECT USRID, EVT_LBL,
       [list_sum(list_transform(string_split(EVT_LBL, '-'),
                 lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN CAST(t AS DOUBLE) ELSE 0.0 END)),
        CAST(len(string_split(EVT_LBL, '-')) AS DOUBLE)] AS vec
FROM log WHERE EVT_LBL IS NOT NULL
