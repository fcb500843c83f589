SELECT level, token, concat(level, '_', token) AS name,
       CAST(row_number() OVER (ORDER BY level, token) - 1 AS INTEGER) AS position,
       count(*) AS users, sum(n) AS events
FROM token_counts GROUP BY level, token
