SELECT row_number() OVER (
    ORDER BY report_month DESC, purchased_value_usd DESC, traffic_source_medium
) AS record_number, *
FROM history_report
