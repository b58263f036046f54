SELECT report_month, medium AS traffic_source_medium,
    CASE
        WHEN user_pseudo_id IS NULL THEN 'unknown'
        WHEN first_day < report_month THEN 'returning'
        ELSE 'new'
    END AS buyer_type,
    count(DISTINCT user_pseudo_id) AS buyers, count(*) AS purchases,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS value_usd
FROM purchase_events LEFT JOIN (
    SELECT user_pseudo_id, min(event_date) AS first_day
    FROM (FROM purchase_history UNION ALL FROM source_facts)
    GROUP BY 1
) USING (user_pseudo_id)
GROUP BY 1, 2, 3
