WITH read_events AS (
    SELECT *,
        [p.value FOR p IN event_params IF p.key = 'session_engaged'] AS flags,
        [p.value.int_value FOR p IN event_params IF p.key = 'engagement_time_msec'] AS times,
        len(flags) = 1 AND coalesce(flags[1].int_value = 1, flags[1].string_value = '1') AS engaged
    FROM visitor_events
    WHERE day IS NOT NULL AND ga_session_id IS NOT NULL
)
SELECT report_month, medium AS traffic_source_medium,
    count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions,
    count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (engaged) AS engaged_sessions,
    engaged_sessions / sessions AS engagement_rate,
    coalesce(sum(times[1]) FILTER (len(times) = 1), 0) / 1000 / sessions AS seconds_per_session,
    count(*) FILTER (event_name = 'page_view') / sessions AS pages_per_session
FROM read_events
GROUP BY 1, 2
