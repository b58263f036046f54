WITH daily AS (
    SELECT event_date, coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
        count(*) AS purchases, coalesce(sum(event_value_in_usd::DECIMAL(38, 10)), 0) AS amount
    FROM purchase_history
    GROUP BY 1, 2
)
SELECT d.event_date, traffic_source_medium, d.purchases, round(d.amount, 2)::DOUBLE AS value_usd,
    round(sum(e.amount) FILTER (d.event_date - e.event_date < 7), 2)::DOUBLE AS value_7d_usd,
    round(sum(e.amount) FILTER (d.event_date - e.event_date < 28), 2)::DOUBLE AS value_28d_usd,
    round(sum(e.amount) FILTER (e.event_date >= date_trunc('month', d.event_date)), 2)::DOUBLE
        AS value_mtd_usd
FROM daily AS d JOIN daily AS e USING (traffic_source_medium)
WHERE e.event_date <= d.event_date
GROUP BY 1, 2, 3, 4
