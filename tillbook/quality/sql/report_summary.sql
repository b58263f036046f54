SELECT count(*) AS total_rows, count(DISTINCT report_month) AS distinct_months,
    count(DISTINCT traffic_source_medium) AS distinct_mediums,
    round(sum(purchased_value_usd), 2) AS grand_total_usd,
    sum(total_purchases)::BIGINT AS grand_total_purchases
FROM history_report
