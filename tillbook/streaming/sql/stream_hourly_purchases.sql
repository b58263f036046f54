SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
    medium AS traffic_source_medium, count(*) AS purchases,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS value_usd
FROM purchase_events
GROUP BY 1, 2
