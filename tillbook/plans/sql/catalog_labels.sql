WITH objects(object_name, own_key, own_value, table_rows) AS (
    SELECT 'facts', 'layer', 'silver', count(*) FROM purchase_history
    UNION ALL SELECT 'report', 'layer', 'gold', count(*) FROM history_report
    UNION ALL SELECT 'data_schema', 'layer', 'all', NULL
    UNION ALL SELECT 'assertion_schema', 'purpose', 'assertions', NULL
)
SELECT object_name,
    unnest([own_key, 'project']) AS label_key,
    unnest([own_value, 'web_shop']) AS label_value,
    table_rows
FROM objects
