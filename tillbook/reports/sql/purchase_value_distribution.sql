SELECT date_trunc('month', event_date)::DATE AS report_month,
    coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
    count(*) AS valued_purchases, min(event_value_in_usd) AS min_usd,
    quantile_cont(event_value_in_usd, 0.5) AS p50_usd,
    quantile_cont(event_value_in_usd, 0.9) AS p90_usd,
    quantile_cont(event_value_in_usd, 0.99) AS p99_usd,
    max(event_value_in_usd) AS max_usd
FROM purchase_history
WHERE event_date IS NOT NULL AND event_value_in_usd IS NOT NULL
GROUP BY 1, 2
