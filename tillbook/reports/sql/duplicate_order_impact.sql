SELECT report_month, medium AS traffic_source_medium, count(*) AS purchases,
    count(*) FILTER (is_first) AS orders,
    round(sum(amount), 2)::DOUBLE AS reported_usd,
    round(sum(if(is_first, amount, 0)), 2)::DOUBLE AS ordered_usd,
    round(sum(if(is_first, 0, amount)), 2)::DOUBLE AS overstated_usd
FROM (
    SELECT *, coalesce(event_value_in_usd, 0)::DECIMAL(38, 10) AS amount,
        coalesce(ecommerce.transaction_id, '') IN ('', '(not set)') OR row_number() OVER (
            PARTITION BY ecommerce.transaction_id
            ORDER BY event_timestamp, event_value_in_usd, day, user_pseudo_id, raw_medium
        ) = 1 AS is_first
    FROM purchase_events
)
GROUP BY 1, 2
