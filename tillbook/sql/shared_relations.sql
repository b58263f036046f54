WITH
-- Each feed line with what makes it unreadable, if anything does.
checked_lines AS (
    SELECT *,
        CASE
            WHEN coalesce(trim(json_text, ' '), '') = '' THEN 'blank'
            WHEN object IS NULL THEN 'not_json'
            WHEN 'VARCHAR' IN flatten([
                json_type(object, ['$.event_timestamp', '$.event_value_in_usd']),
                json_type(object, '$.event_params[*].value.int_value'),
                json_type(object, '$.event_params[*].value.float_value'),
                json_type(object, '$.event_params[*].value.double_value'),
                json_type(object, '$.items[*].price_in_usd'),
                json_type(object, '$.items[*].quantity')
            ]) THEN 'wrong_type'
        END AS defect
    FROM (
        SELECT *,
            CASE WHEN json_valid(json_text) AND regexp_matches(json_text, '^\s*\{')
                THEN json_text END AS object
        FROM feed_lines
    )
),
feed_events AS (
    SELECT line_id, file_name, unnest(from_json(object, '{
        "event_date": "VARCHAR", "event_timestamp": "BIGINT", "event_name": "VARCHAR",
        "event_params": [{"key": "VARCHAR", "value": {"int_value": "BIGINT"}}],
        "event_value_in_usd": "DOUBLE", "user_pseudo_id": "VARCHAR",
        "traffic_source": {"medium": "VARCHAR"}, "items": [{"quantity": "BIGINT"}]
    }'))
    FROM checked_lines
    WHERE defect IS NULL
),
-- The events of all three deliveries, with the values that queries derive from each.
flat_events AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_date, '[0-9]{8}') AND event_date >= '0001'
            THEN try_strptime(event_date, '%Y%m%d')::DATE END AS day,
        date_trunc('month', day)::DATE AS report_month,
        traffic_source.medium AS raw_medium,
        coalesce(raw_medium, '(not set)') AS medium,
        coalesce(raw_medium LIKE '%(data deleted)%', false) AS deleted,
        [p.value.int_value FOR p IN event_params IF p.key = 'ga_session_id'] AS session_ids,
        CASE WHEN len(session_ids) = 1 THEN session_ids[1] END AS ga_session_id,
        [p.value.string_value FOR p IN event_params IF p.key = 'medium'] AS visit_mediums,
        CASE WHEN event_name = 'session_start' AND len(visit_mediums) = 1
            AND visit_mediums[1] NOT LIKE '%(data deleted)%' THEN visit_mediums[1] END AS touch,
        coalesce(list_sum([i.quantity FOR i IN items]), len(items), 0)::BIGINT AS total_items,
        {
            event_date: day, traffic_source_medium: raw_medium, user_pseudo_id: user_pseudo_id,
            ga_session_id: ga_session_id, event_value_in_usd: event_value_in_usd,
            event_timestamp: event_timestamp, total_items: total_items
        } AS fact,
        event_name = 'purchase' AND NOT deleted AND day IS NOT NULL AS is_purchase
    FROM (
        SELECT 'shards' AS origin, * FROM web_events
        UNION ALL BY NAME SELECT 'restated' AS origin, * FROM restated_events
        UNION ALL BY NAME SELECT 'feed' AS origin, * FROM feed_events
    )
),
shard_events AS (FROM flat_events WHERE origin = 'shards'),
visitor_events AS (FROM shard_events WHERE user_pseudo_id IS NOT NULL AND NOT deleted),
purchase_events AS (FROM shard_events WHERE is_purchase),
source_facts AS (SELECT unnest(fact) FROM purchase_events),
history_mark AS (SELECT coalesce(max(event_date), DATE '1970-01-01') FROM purchase_history),
appended_facts AS (
    FROM purchase_history UNION ALL FROM source_facts WHERE event_date > (FROM history_mark)
),
-- Restated purchases, the latest one per complete key, and the history with them merged in.
restated_facts AS (
    SELECT unnest(fact), restatement_id FROM flat_events WHERE origin = 'restated' AND is_purchase
),
latest_restated AS (
    SELECT * EXCLUDE (restatement_id) FROM restated_facts
    WHERE user_pseudo_id IS NOT NULL AND ga_session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY event_date, user_pseudo_id, ga_session_id, event_timestamp
        ORDER BY restatement_id DESC
    ) = 1
),
unrestated_history AS (
    FROM purchase_history
    ANTI JOIN latest_restated USING (event_date, user_pseudo_id, ga_session_id, event_timestamp)
),
merged_facts AS (
    FROM unrestated_history
    UNION ALL
    SELECT latest_restated.* FROM purchase_history
    JOIN latest_restated USING (event_date, user_pseudo_id, ga_session_id, event_timestamp)
    UNION ALL
    SELECT * EXCLUDE (restatement_id) FROM restated_facts
    ANTI JOIN purchase_history USING (event_date, user_pseudo_id, ga_session_id, event_timestamp)
),
-- The monthly report of each set of facts.
reports AS (
    SELECT facts,
        date_trunc('month', event_date)::DATE AS report_month,
        coalesce(traffic_source_medium, '(not set)') AS traffic_source_medium,
        round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS purchased_value_usd,
        sum(total_items)::BIGINT AS total_purchased_items,
        count(*) AS total_purchases,
        round((sum(total_items) / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS avg_items_per_purchase
    FROM (
        SELECT unnest(['history', 'both']) AS facts, * FROM purchase_history
        UNION ALL SELECT unnest(['source', 'both']), * FROM source_facts
        UNION ALL SELECT 'appended', * FROM appended_facts
        UNION ALL SELECT 'merged', * FROM merged_facts
    )
    GROUP BY 1, 2, 3
),
history_report AS (SELECT * EXCLUDE (facts) FROM reports WHERE facts = 'history'),
source_report AS (SELECT * EXCLUDE (facts) FROM reports WHERE facts = 'source')
