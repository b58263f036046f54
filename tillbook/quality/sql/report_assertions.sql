SELECT 'report_month_not_null' AS assertion, * FROM history_report WHERE report_month IS NULL
UNION ALL SELECT 'medium_not_null', * FROM history_report WHERE traffic_source_medium IS NULL
UNION ALL SELECT 'purchases_positive', * FROM history_report WHERE total_purchases <= 0
UNION ALL SELECT 'avg_items_not_negative', * FROM history_report WHERE avg_items_per_purchase < 0
