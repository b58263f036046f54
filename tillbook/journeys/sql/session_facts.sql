SELECT user_pseudo_id, ga_session_id,
    min(event_timestamp) AS first_timestamp, max(event_timestamp) AS last_timestamp,
    count(*) AS events, count(*) FILTER (event_name = 'page_view') AS page_views,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    sum(event_value_in_usd) FILTER (event_name = 'purchase') AS value_usd,
    first(addresses[1] ORDER BY event_timestamp, addresses[1]) FILTER (
        event_name = 'page_view' AND len(addresses) = 1 AND addresses[1] IS NOT NULL
    ) AS landing_page
FROM (
    SELECT *, [p.value.string_value FOR p IN event_params IF p.key = 'page_location'] AS addresses
    FROM visitor_events
)
WHERE ga_session_id IS NOT NULL
GROUP BY 1, 2
