SELECT report_month, traffic_source_medium,
    coalesce(max(total_purchases) FILTER (facts = 'history'), 0) AS purchases_before,
    coalesce(max(total_purchases) FILTER (facts = 'merged'), 0) AS purchases_after,
    coalesce(max(purchased_value_usd) FILTER (facts = 'history'), 0) AS value_before_usd,
    coalesce(max(purchased_value_usd) FILTER (facts = 'merged'), 0) AS value_after_usd
FROM reports
WHERE report_month IS NOT NULL
GROUP BY 1, 2
HAVING purchases_before != purchases_after OR value_before_usd != value_after_usd
