WITH typed AS (
    SELECT user_pseudo_id, ga_session_id,
        [p.value.string_value FOR p IN event_params IF p.key = 'search_term'] AS terms,
        EXISTS (
            FROM visitor_events AS later
            WHERE later.event_name = 'purchase' AND later.event_timestamp >= s.event_timestamp
                AND later.user_pseudo_id = s.user_pseudo_id
                AND later.ga_session_id = s.ga_session_id
        ) AS bought
    FROM visitor_events AS s
    WHERE event_name = 'view_search_results' AND ga_session_id IS NOT NULL
)
SELECT coalesce(CASE WHEN len(terms) = 1 THEN terms[1] END, '(not set)') AS search_term,
    count(*) AS searches, count(DISTINCT (user_pseudo_id, ga_session_id)) AS sessions,
    count(DISTINCT (user_pseudo_id, ga_session_id)) FILTER (bought) AS converting_sessions,
    converting_sessions / sessions AS conversion_rate
FROM typed
GROUP BY 1
