WITH late AS (
    FROM (
        SELECT coalesce(event_value_in_usd, 0)::DECIMAL(38, 10) AS amount, (
            SELECT max(day) FROM purchase_events WHERE shard_suffix < p.shard_suffix
        ) - day AS days_behind
        FROM purchase_events AS p
    )
    WHERE days_behind >= 0
)
SELECT lookback_days,
    count(*) FILTER (days_behind <= lookback_days) AS recovered_purchases,
    round(sum(if(days_behind <= lookback_days, amount, 0)), 2)::DOUBLE AS recovered_value_usd,
    count(*) FILTER (days_behind > lookback_days) AS missed_purchases,
    round(sum(if(days_behind > lookback_days, amount, 0)), 2)::DOUBLE AS missed_value_usd
FROM (SELECT unnest(range(29))::INTEGER AS lookback_days) LEFT JOIN late ON true
GROUP BY 1
