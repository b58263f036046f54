SELECT * FROM source_report
ORDER BY report_month DESC, purchased_value_usd DESC, traffic_source_medium
