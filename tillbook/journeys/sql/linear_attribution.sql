WITH shares AS (
    SELECT p.report_month, coalesce(t.touch, '(none)') AS touch_medium,
        1 / count(*) OVER (PARTITION BY purchase) AS part,
        coalesce(p.event_value_in_usd, 0) AS amount
    FROM (SELECT *, row_number() OVER () AS purchase FROM purchase_events) AS p
    LEFT JOIN (FROM shard_events WHERE touch IS NOT NULL) AS t
        ON t.user_pseudo_id = p.user_pseudo_id
        AND t.event_timestamp BETWEEN p.event_timestamp - 30 * 86400000000 AND p.event_timestamp
)
SELECT report_month, touch_medium, sum(part) AS credited_purchases,
    sum(part * amount) AS credited_value_usd
FROM shares
GROUP BY 1, 2
