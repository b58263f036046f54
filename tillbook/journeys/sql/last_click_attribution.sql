SELECT report_month, medium AS traffic_source_medium,
    coalesce(last_touch, '(none)') AS last_click_medium, count(*) AS purchases,
    round(sum(event_value_in_usd::DECIMAL(38, 10)), 2)::DOUBLE AS value_usd
FROM (
    SELECT *, (
        SELECT first(t.touch ORDER BY t.event_timestamp DESC, t.touch)
        FROM shard_events AS t
        WHERE t.user_pseudo_id = p.user_pseudo_id AND t.touch != '(none)'
            AND p.event_timestamp - t.event_timestamp BETWEEN 0 AND 30 * 86400000000
    ) AS last_touch
    FROM purchase_events AS p
)
GROUP BY 1, 2, 3
