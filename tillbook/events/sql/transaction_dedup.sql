WITH sent AS (
    SELECT ecommerce.transaction_id, day AS event_date, raw_medium AS traffic_source_medium,
        user_pseudo_id, event_value_in_usd, event_timestamp
    FROM purchase_events
)
SELECT *, count(*) OVER (PARTITION BY transaction_id) AS copies
FROM sent
WHERE transaction_id NOT IN ('', '(not set)')
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY event_timestamp, event_value_in_usd, event_date, user_pseudo_id, traffic_source_medium
) = 1
UNION ALL
SELECT *, 1 FROM sent WHERE coalesce(transaction_id, '') IN ('', '(not set)')
