WITH calendar AS (
    SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE AS day
    FROM purchase_history
), daily AS (
    SELECT day AS event_date, count(h.event_date) AS purchases
    FROM calendar LEFT JOIN purchase_history AS h ON h.event_date = day
    GROUP BY day
), compared AS (
    SELECT *,
        CASE WHEN count(*) OVER earlier = 28 THEN median(purchases) OVER earlier END AS baseline
    FROM daily
    WINDOW earlier AS (ORDER BY event_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE
    WHEN baseline IS NULL THEN 'unknown'
    WHEN purchases < baseline / 2 THEN 'low'
    WHEN purchases > baseline * 2 THEN 'high'
    ELSE 'normal'
END AS status
FROM compared
