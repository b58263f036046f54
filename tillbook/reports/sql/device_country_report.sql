SELECT report_month, medium AS traffic_source_medium,
    coalesce(device.category, '(not set)') AS device_category,
    coalesce(geo.country, '(not set)') AS country,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS purchased_value_usd,
    sum(total_items)::BIGINT AS total_purchased_items, count(*) AS total_purchases,
    round((sum(total_items) / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS avg_items_per_purchase
FROM purchase_events
GROUP BY 1, 2, 3, 4
