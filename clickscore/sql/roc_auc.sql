, per_score AS (
    SELECT score, sum(CASE WHEN FLAG = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN FLAG = 1 THEN 0 ELSE 1 END) AS neg
    FROM labelled_scores GROUP BY score
), below AS (
    SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM per_score
)
SELECT sum(pos) AS positives, sum(neg) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM below
