SELECT (4 - bit_count(grouping(report_month, medium, source, campaign)))::INTEGER AS depth,
    report_month, medium AS traffic_source_medium, source, campaign,
    count(*) AS total_purchases, count(DISTINCT user_pseudo_id) AS buyers,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS purchased_value_usd
FROM (
    SELECT *, coalesce(traffic_source.source, '(not set)') AS source,
        coalesce(traffic_source.name, '(not set)') AS campaign
    FROM purchase_events
)
GROUP BY ROLLUP (report_month, medium, source, campaign)
HAVING count(*) > 0
