SELECT report_month, traffic_source_medium, purchased_value_usd, total_purchases,
    rank() OVER (same_month ORDER BY purchased_value_usd DESC NULLS LAST)::INTEGER AS value_rank,
    rank() OVER (same_month ORDER BY total_purchases DESC)::INTEGER AS volume_rank,
    purchased_value_usd / nullif(round(sum(purchased_value_usd) OVER same_month, 2), 0)
        AS value_share
FROM history_report
WHERE report_month IS NOT NULL
WINDOW same_month AS (PARTITION BY report_month)
