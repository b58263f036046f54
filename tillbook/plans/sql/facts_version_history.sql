WITH restatements AS (
    SELECT DISTINCT * FROM (
        SELECT unnest(fact), restatement_id, restated_at FROM flat_events
        WHERE origin = 'restated' AND is_purchase
    )
),
versions AS (
    SELECT *, 0 AS version, NULL::TIMESTAMP AS valid_from FROM purchase_history
    UNION ALL
    SELECT * EXCLUDE (restatement_id, restated_at),
        CASE WHEN user_pseudo_id IS NULL OR ga_session_id IS NULL THEN 1
            ELSE row_number() OVER (
                PARTITION BY event_date, user_pseudo_id, ga_session_id, event_timestamp
                ORDER BY restatement_id
            )
        END::INT,
        restated_at
    FROM restatements
)
SELECT own.*, successor.valid_from AS valid_to
FROM versions AS own
LEFT JOIN versions AS successor
    ON successor.version = own.version + 1
    AND successor.event_date = own.event_date
    AND successor.user_pseudo_id = own.user_pseudo_id
    AND successor.ga_session_id = own.ga_session_id
    AND successor.event_timestamp = own.event_timestamp
