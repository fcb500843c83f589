, active AS (
    SELECT USRID, CAST(FLAG = 1 AS INTEGER) AS bought, CAST(floor(log2(count(*))) AS INTEGER) AS band
    FROM log JOIN train_flg USING (USRID) GROUP BY USRID, FLAG
), expecting AS (
    SELECT *, avg(bought) OVER (PARTITION BY band) AS expected FROM active
), items AS (
    SELECT DISTINCT USRID, array_to_string(string_split(EVT_LBL, '-')[1:n], '-') AS item
    FROM log, range(1, 4) levels(n) WHERE n <= len(string_split(EVT_LBL, '-'))
)
SELECT item, count(*) AS users, CAST(sum(bought) AS BIGINT) AS buyers, sum(expected) AS expected_buyers,
       CASE WHEN sum(expected) > 0 THEN sum(bought) / sum(expected) END AS lift
FROM items JOIN expecting USING (USRID) GROUP BY item
