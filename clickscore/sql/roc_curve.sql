, per_score AS (
    SELECT score, sum(CASE WHEN FLAG = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN FLAG = 1 THEN 0 ELSE 1 END) AS neg
    FROM labelled_scores GROUP BY score
), totals AS (SELECT sum(pos) AS p, sum(neg) AS n FROM per_score)
SELECT CAST(NULL AS DOUBLE) AS threshold,
       CASE WHEN n > 0 THEN 0.0 END AS fpr, CASE WHEN p > 0 THEN 0.0 END AS tpr FROM totals
UNION ALL
SELECT score AS threshold,
       CASE WHEN n > 0 THEN sum(neg) OVER (ORDER BY score DESC) / n END AS fpr,
       CASE WHEN p > 0 THEN sum(pos) OVER (ORDER BY score DESC) / p END AS tpr
FROM per_score, totals
