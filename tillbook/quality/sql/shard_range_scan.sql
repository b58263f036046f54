SELECT shard_suffix, event_name, count(*) AS events,
    count(DISTINCT user_pseudo_id) AS distinct_users,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS value_usd
FROM web_events
WHERE shard_suffix BETWEEN '20241125' AND '20241205'
GROUP BY 1, 2
