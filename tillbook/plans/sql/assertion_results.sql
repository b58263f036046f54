WITH counts (layer, assertion, rows_checked, rows_failed) AS (
    SELECT 'facts', 'event_date_not_null', count(*), count(*) FILTER (event_date IS NULL)
    FROM source_facts
    UNION ALL
    SELECT 'facts', 'user_pseudo_id_not_null', count(*), count(*) FILTER (user_pseudo_id IS NULL)
    FROM source_facts
    UNION ALL
    SELECT 'facts', 'value_not_negative', count(*), count(*) FILTER (event_value_in_usd < 0)
    FROM source_facts
    UNION ALL
    SELECT 'report', 'report_month_not_null', count(*), count(*) FILTER (report_month IS NULL)
    FROM source_report
    UNION ALL
    SELECT 'report', 'medium_not_null', count(*), count(*) FILTER (traffic_source_medium IS NULL)
    FROM source_report
    UNION ALL
    SELECT 'report', 'purchases_positive', count(*), count(*) FILTER (total_purchases <= 0)
    FROM source_report
    UNION ALL
    SELECT 'report', 'avg_items_not_negative', count(*),
        count(*) FILTER (avg_items_per_purchase < 0)
    FROM source_report
)
SELECT *, rows_failed = 0 AS passed FROM counts
