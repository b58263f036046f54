SELECT date_trunc('week', event_date)::DATE AS week_start,
    coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS purchased_value_usd,
    sum(total_items)::BIGINT AS total_purchased_items, count(*) AS total_purchases,
    round((sum(total_items) / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS avg_items_per_purchase
FROM purchase_history
WHERE event_date BETWEEN DATE '2024-05-15' AND DATE '2024-07-14'
GROUP BY 1, 2
