-- Each user's log up to the end of each of their active days, taken afresh for every day.
, days AS (
    SELECT DISTINCT USRID, CAST(OCC_TIM AS DATE) AS day FROM log JOIN spine USING (USRID)
), until AS (
    SELECT d.day, l.*,
           epoch(lead(l.OCC_TIM) OVER (PARTITION BY d.USRID, d.day ORDER BY l.OCC_TIM, l.seq)) - epoch(l.OCC_TIM) AS gap
    FROM days d JOIN log l ON l.USRID = d.USRID AND CAST(l.OCC_TIM AS DATE) <= d.day
)
SELECT USRID, day, count(DISTINCT EVT_LBL) AS EVT_LBL_set_len,
       coalesce(avg(gap), 0) AS next_time_mean, coalesce(stddev_samp(gap), 0) AS next_time_std,
       coalesce(min(gap), 0) AS next_time_min, coalesce(max(gap), 0) AS next_time_max,
       CAST(coalesce(first(TCH_TYP ORDER BY seq), 0) AS INTEGER) AS TCH_TYP, count(*) AS user_click_times
FROM until GROUP BY USRID, day
