, starts AS (
    SELECT *, coalesce(epoch(OCC_TIM) - epoch(lag(OCC_TIM) OVER (PARTITION BY USRID ORDER BY OCC_TIM, seq)) > 1800, true) AS new
    FROM log
), visits AS (
    SELECT *, CAST(sum(CAST(new AS INTEGER)) OVER (PARTITION BY USRID ORDER BY OCC_TIM, seq) AS BIGINT) AS visit FROM starts
)
SELECT USRID, visit, min(OCC_TIM) AS start_time, max(OCC_TIM) AS end_time, count(*) AS clicks,
       count(DISTINCT EVT_LBL) AS distinct_labels,
       arg_min_null(EVT_LBL, (OCC_TIM, seq)) AS first_label, arg_max_null(EVT_LBL, (OCC_TIM, seq)) AS last_label
FROM visits GROUP BY USRID, visit
