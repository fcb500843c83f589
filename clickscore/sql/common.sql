-- Shared definitions: both logs in arrival order with parsed UTC times, the spine, profiles.
WITH raw_log AS (
    SELECT USRID, EVT_LBL, OCC_TIM, TCH_TYP, 'train_log' AS source,
           (CAST(0 AS BIGINT) << 60) + row_number() OVER () - 1 AS seq
    FROM train_log
    UNION ALL
    SELECT USRID, EVT_LBL, OCC_TIM, TCH_TYP, 'test_log' AS source,
           (CAST(1 AS BIGINT) << 60) + row_number() OVER () - 1 AS seq
    FROM test_log
), parsed_log AS (
    SELECT *,
           CASE WHEN regexp_full_match(OCC_TIM, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
                THEN try_strptime(OCC_TIM, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM raw_log
), log AS (
    SELECT USRID, EVT_LBL, ts AS OCC_TIM, TCH_TYP, seq FROM parsed_log WHERE ts IS NOT NULL
), spine AS (
    SELECT USRID, FLAG FROM train_flg
    UNION ALL
    SELECT USRID, -1 AS FLAG FROM submit_sample
), profiles AS (
    SELECT * FROM train_agg UNION ALL SELECT * FROM test_agg
), profile_rows AS (
    SELECT DISTINCT * FROM profiles
), profile_features AS (
    SELECT s.USRID, coalesce(COLUMNS(p.* EXCLUDE (USRID)), 0)
    FROM spine s LEFT JOIN profile_rows p USING (USRID)
), gaps AS (
    SELECT *, epoch(lead(OCC_TIM) OVER (PARTITION BY USRID ORDER BY OCC_TIM, seq)) - epoch(OCC_TIM) AS gap
    FROM log
), per_user AS (
    SELECT USRID, count(DISTINCT EVT_LBL) AS kinds, avg(gap) AS mean, stddev_samp(gap) AS sd,
           min(gap) AS lo, max(gap) AS hi, first(TCH_TYP ORDER BY seq) AS touch, count(*) AS n
    FROM gaps GROUP BY USRID
), user_activity AS (
    SELECT USRID, coalesce(kinds, 0) AS EVT_LBL_set_len,
           coalesce(mean, 0) AS next_time_mean, coalesce(sd, 0) AS next_time_std,
           coalesce(lo, 0) AS next_time_min, coalesce(hi, 0) AS next_time_max,
           CAST(coalesce(touch, 0) AS INTEGER) AS TCH_TYP, coalesce(n, 0) AS user_click_times
    FROM spine LEFT JOIN per_user USING (USRID)
), levels AS (
    SELECT USRID, CAST(generate_subscripts(string_split(EVT_LBL, '-'), 1) - 1 AS INTEGER) AS level,
           unnest(string_split(EVT_LBL, '-')) AS token
    FROM log WHERE EVT_LBL IS NOT NULL
), token_counts AS (
    SELECT USRID, level, token, count(*) AS n FROM levels GROUP BY ALL
), labelled_scores AS (
    SELECT s.USRID, s.FLAG, p.V1 AS score FROM spine s JOIN profile_features p USING (USRID) WHERE s.FLAG <> -1
)
