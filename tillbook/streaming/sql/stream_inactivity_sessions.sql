WITH paused AS (
    SELECT *, event_timestamp - lag(event_timestamp) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS pause
    FROM visitor_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 30 * 60e6) OVER (
        PARTITION BY user_pseudo_id ORDER BY event_timestamp
    ) AS visit
    FROM paused
)
SELECT user_pseudo_id, min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp, count(*) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY user_pseudo_id, visit
