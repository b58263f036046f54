SELECT user_pseudo_id,
    min(event_timestamp) AS first_timestamp,
    max(event_timestamp) AS last_timestamp,
    first(medium ORDER BY event_timestamp, medium) AS first_medium,
    count(*) AS events,
    count(DISTINCT ga_session_id) AS sessions,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    round(sum(event_value_in_usd::DECIMAL(38, 10)) FILTER (event_name = 'purchase'), 2)::DOUBLE
        AS value_usd
FROM visitor_events
GROUP BY user_pseudo_id
