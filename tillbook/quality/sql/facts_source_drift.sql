WITH copies AS (
    SELECT event_date, count(*) FILTER (side = 'source') AS in_source,
        count(*) FILTER (side = 'stored') AS in_table
    FROM (
        SELECT 'source' AS side, * FROM source_facts
        UNION ALL SELECT 'stored', * FROM appended_facts
    )
    GROUP BY event_date, traffic_source_medium, user_pseudo_id, ga_session_id, event_value_in_usd,
        event_timestamp, total_items
)
SELECT event_date, sum(in_source)::BIGINT AS source_rows, sum(in_table)::BIGINT AS stored_rows,
    CASE
        WHEN event_date < (
            SELECT coalesce(min(try_strptime(shard_suffix, '%Y%m%d')), DATE '9999-12-31')
            FROM web_events
            WHERE regexp_full_match(shard_suffix, '[0-9]{8}') AND shard_suffix >= '0001'
        ) THEN 'expired'
        WHEN source_rows = 0 THEN 'not_in_source'
        WHEN stored_rows = 0 THEN 'not_loaded'
        WHEN bool_and(in_source = in_table) THEN 'matches'
        ELSE 'differs'
    END AS status
FROM copies
GROUP BY 1
