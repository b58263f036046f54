WITH entries AS (
    SELECT report_month, medium, purchase, unnest(items) AS item,
        len([i FOR i IN items IF i.quantity IS NOT NULL]) AS stated
    FROM (SELECT *, row_number() OVER () AS purchase FROM purchase_events)
), totals AS (
    SELECT report_month, medium, item.item_id,
        sum(coalesce(item.quantity, CASE WHEN stated = 0 THEN 1 ELSE 0 END))::BIGINT AS units,
        count(DISTINCT purchase) AS purchases
    FROM entries
    WHERE item.item_id != '(not set)'
    GROUP BY 1, 2, 3
)
SELECT report_month, medium AS traffic_source_medium, item_id,
    row_number() OVER (PARTITION BY report_month, medium ORDER BY units DESC, item_id)::INTEGER
        AS item_rank,
    units, purchases
FROM totals
QUALIFY item_rank <= 10
