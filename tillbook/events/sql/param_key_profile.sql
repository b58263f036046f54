WITH entries AS (
    SELECT row_id, event_name, shard_suffix, unnest(event_params, recursive := true)
    FROM (SELECT *, row_number() OVER () AS row_id FROM web_events)
)
SELECT event_name, key AS param_key, count(*) AS entries, count(DISTINCT row_id) AS events,
    count(DISTINCT row_id) FILTER (times > 1) AS events_with_repeats,
    count(string_value) AS string_values, count(int_value) AS int_values,
    count(float_value) AS float_values, count(double_value) AS double_values,
    count(*) FILTER (
        string_value IS NULL AND coalesce(int_value, float_value, double_value) IS NULL
    ) AS empty_values,
    min(shard_suffix) AS first_shard, max(shard_suffix) AS last_shard
FROM (SELECT *, count(*) OVER (PARTITION BY row_id, key) AS times FROM entries)
GROUP BY 1, 2
