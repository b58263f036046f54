WITH visits AS (
    SELECT count(*) FILTER (event_name = 'page_view') AS page_views,
        count(*) FILTER (event_name = 'purchase') AS purchases,
        sum(event_value_in_usd::DECIMAL(38, 10)) FILTER (event_name = 'purchase') AS amount,
        first(addresses[1] ORDER BY event_timestamp, addresses[1]) FILTER (
            event_name = 'page_view' AND len(addresses) = 1 AND addresses[1] IS NOT NULL
        ) AS address
    FROM (
        SELECT *,
            [p.value.string_value FOR p IN event_params IF p.key = 'page_location'] AS addresses
        FROM visitor_events
    )
    WHERE ga_session_id IS NOT NULL
    GROUP BY user_pseudo_id, ga_session_id
)
SELECT coalesce(string_split(string_split(address, '?')[1], '#')[1], '(not set)') AS landing_page,
    count(*) AS sessions, count(*) FILTER (page_views <= 1 AND purchases = 0) AS bounces,
    count(*) FILTER (purchases > 0) AS converting_sessions,
    converting_sessions / sessions AS conversion_rate,
    round(sum(amount), 2)::DOUBLE AS value_usd
FROM visits
GROUP BY 1
