WITH firsts AS (
    SELECT medium, (event_timestamp - user_first_touch_timestamp) / 3600e6 AS lag_hours
    FROM purchase_events
    WHERE user_pseudo_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp, medium, user_first_touch_timestamp
    ) = 1
)
SELECT medium AS traffic_source_medium,
    CASE
        WHEN lag_hours IS NULL OR lag_hours < 0 THEN 'unknown'
        WHEN lag_hours < 1 THEN 'under_1_hour'
        WHEN lag_hours < 24 THEN 'under_1_day'
        WHEN lag_hours < 7 * 24 THEN 'under_7_days'
        WHEN lag_hours < 30 * 24 THEN 'under_30_days'
        ELSE 'later'
    END AS lag_band,
    count(*) AS buyers, avg(lag_hours) FILTER (lag_hours >= 0) AS mean_lag_hours
FROM firsts
GROUP BY 1, 2
