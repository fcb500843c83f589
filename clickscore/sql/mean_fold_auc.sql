, scored AS (SELECT *, CAST(USRID % 5 AS INTEGER) AS fold FROM labelled_scores
), per_score AS (
    SELECT fold, score, sum(CASE WHEN FLAG = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN FLAG = 1 THEN 0 ELSE 1 END) AS neg
    FROM scored GROUP BY fold, score
), below AS (
    SELECT *, coalesce(sum(neg) OVER (PARTITION BY fold ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM per_score
), per_fold AS (
    SELECT fold, sum(pos) + sum(neg) AS users,
           CASE WHEN sum(pos) > 0 AND sum(neg) > 0
                THEN sum(pos * (neg_below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
    FROM below GROUP BY fold
)
SELECT fold, users, auc, avg(auc) OVER () AS mean_auc FROM per_fold
