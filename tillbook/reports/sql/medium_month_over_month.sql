SELECT report_month, traffic_source_medium,
    coalesce(this.total_purchases, 0) AS purchases,
    coalesce(this.purchased_value_usd, 0) AS value_usd,
    coalesce(previous.total_purchases, 0) AS previous_purchases,
    coalesce(previous.purchased_value_usd, 0) AS previous_value_usd,
    CASE WHEN previous_value_usd > 0
        THEN (value_usd - previous_value_usd) / previous_value_usd END AS value_growth
FROM history_report AS this
FULL JOIN (
    SELECT * REPLACE ((report_month + INTERVAL 1 MONTH)::DATE AS report_month) FROM history_report
) AS previous USING (report_month, traffic_source_medium)
WHERE report_month <= (SELECT max(report_month) FROM history_report)
