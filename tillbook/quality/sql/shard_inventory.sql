WITH delivered AS (
    SELECT *, try_strptime(shard_suffix, '%Y%m%d')::DATE AS shard_day
    FROM shard_events
    WHERE regexp_full_match(shard_suffix, '[0-9]{8}')
), calendar (shard_day) AS (
    SELECT unnest(generate_series(min(shard_day), max(shard_day), INTERVAL 1 DAY))::DATE
    FROM delivered
)
SELECT shard_day, count(shard_suffix) > 0 AS present, count(shard_suffix) AS events,
    count(*) FILTER (event_name = 'purchase') AS purchase_events,
    count(*) FILTER (day < shard_day) AS late_events,
    min(day) AS first_event_date, max(day) AS last_event_date
FROM calendar LEFT JOIN delivered USING (shard_day)
GROUP BY shard_day
