WITH baskets AS (
    SELECT *, coalesce(len(items), 0) AS entries,
        len([i FOR i IN items IF i.quantity IS NULL]) AS unstated,
        CASE
            WHEN entries = 0 THEN 'no_items'
            WHEN unstated = entries THEN 'item_count'
            WHEN unstated > 0 THEN 'partial'
            ELSE 'complete'
        END AS quantity_basis,
        len([i FOR i IN items IF i.price_in_usd IS NULL]) AS unpriced,
        list_sum([i.price_in_usd * i.quantity FOR i IN items]) AS basket_value
    FROM purchase_events
)
SELECT report_month, quantity_basis,
    CASE
        WHEN quantity_basis != 'complete' OR event_value_in_usd IS NULL OR unpriced > 0
            THEN 'unknown'
        WHEN abs(event_value_in_usd - basket_value) < 0.005 THEN 'match'
        ELSE 'mismatch'
    END AS value_check,
    count(*) AS purchases, sum(entries)::BIGINT AS item_entries,
    sum(total_items)::BIGINT AS total_purchased_items
FROM baskets
GROUP BY 1, 2, 3
