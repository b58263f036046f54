SELECT item_id, count(*) FILTER (event_name = 'view_item') AS views,
    count(*) FILTER (event_name = 'add_to_cart') AS carts,
    count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
    count(*) FILTER (event_name = 'purchase') AS purchases,
    count(*) FILTER (event_name = 'refund') AS refunds,
    purchases / nullif(views, 0) AS purchases_per_view,
    refunds / nullif(purchases, 0) AS refunds_per_purchase
FROM (
    SELECT event_name, unnest(list_distinct([i.item_id FOR i IN items])) AS item_id
    FROM shard_events
    WHERE NOT deleted
        AND event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase', 'refund')
)
WHERE item_id != '(not set)'
GROUP BY 1
