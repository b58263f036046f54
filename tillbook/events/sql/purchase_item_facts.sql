SELECT day AS event_date, raw_medium AS traffic_source_medium, user_pseudo_id, event_timestamp,
    item_position::INTEGER AS item_position, item.item_id, item.item_category, item.quantity,
    coalesce(item.quantity, CASE WHEN stated = 0 THEN 1 ELSE 0 END) AS units,
    units * item.price_in_usd AS line_value_usd
FROM (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS item_position,
        len([i FOR i IN items IF i.quantity IS NOT NULL]) AS stated
    FROM purchase_events
)
