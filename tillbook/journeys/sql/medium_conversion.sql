SELECT report_month, medium AS traffic_source_medium, count(DISTINCT user_pseudo_id) AS users,
    count(DISTINCT visit) AS sessions,
    count(DISTINCT user_pseudo_id) FILTER (event_name = 'purchase') AS buyers,
    count(DISTINCT visit) FILTER (event_name = 'purchase') AS converting_sessions,
    converting_sessions / nullif(sessions, 0) AS conversion_rate
FROM (
    SELECT *, CASE WHEN ga_session_id IS NOT NULL THEN (user_pseudo_id, ga_session_id) END AS visit
    FROM visitor_events
)
WHERE day IS NOT NULL
GROUP BY 1, 2
