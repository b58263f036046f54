SELECT day AS event_date, shard_suffix, mark, count(*) AS missed_purchases,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS missed_value_usd
FROM (
    SELECT *,
        (SELECT max(day) FROM purchase_events WHERE shard_suffix < p.shard_suffix) AS mark
    FROM purchase_events AS p
)
WHERE day <= mark
GROUP BY 1, 2, 3
