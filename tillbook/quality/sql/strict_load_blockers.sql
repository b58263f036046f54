WITH checked AS (
    SELECT restatement_id, session_ids, unnest(fact),
        count(*) OVER (PARTITION BY day, user_pseudo_id, ga_session_id, event_timestamp) AS alike
    FROM flat_events
    WHERE origin = 'restated' AND event_name = 'purchase' AND NOT deleted
)
SELECT restatement_id, reason, count(*) AS deliveries
FROM (
    SELECT restatement_id, 'invalid_day' AS reason FROM checked WHERE event_date IS NULL
    UNION ALL
    SELECT restatement_id, 'repeated_session' FROM checked WHERE len(session_ids) > 1
    UNION ALL
    SELECT restatement_id, 'ambiguous_match' FROM checked
    SEMI JOIN purchase_history USING (event_date, user_pseudo_id, ga_session_id, event_timestamp)
    WHERE alike > 1
)
GROUP BY 1, 2
