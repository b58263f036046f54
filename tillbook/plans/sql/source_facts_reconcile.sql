SELECT event_date, count(*) AS source_purchases,
    count(*) FILTER (day IS NULL) AS invalid_day_rows,
    count(*) FILTER (day IS NOT NULL AND deleted) AS deleted_rows,
    count(*) FILTER (NOT deleted AND day <= (FROM history_mark)) AS skipped_rows,
    count(*) FILTER (NOT deleted AND day > (FROM history_mark)) AS loaded_rows,
    (SELECT count(*) FROM appended_facts AS f WHERE f.event_date = e.day) AS stored_rows
FROM shard_events AS e
WHERE event_name = 'purchase'
GROUP BY event_date, day
