WITH refunds AS (
    SELECT ecommerce.transaction_id, count(*) AS times,
        sum(event_value_in_usd::DECIMAL(38, 10)) AS refunded
    FROM web_events
    WHERE event_name = 'refund' AND ecommerce.transaction_id NOT IN ('', '(not set)')
    GROUP BY 1
), numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY ecommerce.transaction_id ORDER BY event_timestamp, day, medium
    ) AS place
    FROM purchase_events
), totals AS (
    SELECT report_month, medium, coalesce(sum(event_value_in_usd::DECIMAL(38, 10)), 0) AS gross,
        coalesce(sum(refunded), 0) AS refunded, coalesce(sum(times), 0)::BIGINT AS refunds
    FROM numbered
    LEFT JOIN refunds ON refunds.transaction_id = ecommerce.transaction_id AND place = 1
    GROUP BY 1, 2
)
SELECT report_month, medium AS traffic_source_medium, round(gross, 2)::DOUBLE AS gross_usd,
    round(refunded, 2)::DOUBLE AS refunded_usd, round(gross - refunded, 2)::DOUBLE AS net_usd,
    refunds
FROM totals
