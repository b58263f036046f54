WITH scoped AS (
    SELECT 'source' AS scope, day, user_pseudo_id FROM shard_events WHERE event_name = 'purchase'
    UNION ALL SELECT 'expected', event_date, user_pseudo_id FROM source_facts
    UNION ALL SELECT 'after_append', event_date, user_pseudo_id FROM appended_facts
    UNION ALL SELECT 'after_full_load', event_date, user_pseudo_id FROM source_facts
),
measures AS (
    SELECT scopes.scope,
        count(scoped.scope) AS row_count,
        count(DISTINCT user_pseudo_id) AS distinct_users,
        min(day) AS earliest_date,
        max(day) AS latest_date
    FROM (VALUES ('source'), ('expected'), ('after_append'), ('after_full_load')) AS scopes(scope)
    LEFT JOIN scoped ON scoped.scope = scopes.scope
    GROUP BY 1
)
SELECT own.*,
    own.row_count = wanted.row_count AS count_matches,
    own.distinct_users = wanted.distinct_users AS users_match,
    CASE WHEN wanted.scope IS NOT NULL THEN
        own.earliest_date IS NOT DISTINCT FROM wanted.earliest_date
        AND own.latest_date IS NOT DISTINCT FROM wanted.latest_date
    END AS dates_match
FROM measures AS own
LEFT JOIN measures AS wanted ON wanted.scope = 'expected' AND own.scope LIKE 'after%'
