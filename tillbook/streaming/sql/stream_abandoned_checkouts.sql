SELECT user_pseudo_id, event_timestamp, raw_medium AS traffic_source_medium, event_value_in_usd
FROM visitor_events AS c
WHERE event_name = 'begin_checkout' AND NOT EXISTS (
    FROM visitor_events AS p
    WHERE p.event_name = 'purchase' AND p.user_pseudo_id = c.user_pseudo_id
        AND p.event_timestamp BETWEEN c.event_timestamp AND c.event_timestamp + 3600000000
)
