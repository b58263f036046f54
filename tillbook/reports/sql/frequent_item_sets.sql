WITH entries AS MATERIALIZED (
    SELECT DISTINCT basket, item
    FROM (
        SELECT basket, unnest([i.item_id FOR i IN items]) AS item
        FROM (SELECT items, row_number() OVER () AS basket FROM purchase_events)
    )
    WHERE item != '(not set)'
), total AS (SELECT count(DISTINCT basket) AS baskets FROM entries),
needed AS (SELECT greatest(5, baskets / 1000) FROM total),
singles AS (
    SELECT basket, [item] AS item_ids FROM entries
    QUALIFY count(*) OVER (PARTITION BY item) >= (FROM needed)
), pairs AS (
    SELECT basket, s.item_ids || [item] AS item_ids FROM singles AS s JOIN entries USING (basket)
    WHERE item > s.item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.item_ids, item) >= (FROM needed)
), triples AS (
    SELECT basket, s.item_ids || [item] AS item_ids FROM pairs AS s JOIN entries USING (basket)
    WHERE item > s.item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.item_ids, item) >= (FROM needed)
), quadruples AS (
    SELECT basket, s.item_ids || [item] AS item_ids FROM triples AS s JOIN entries USING (basket)
    WHERE item > s.item_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY s.item_ids, item) >= (FROM needed)
)
SELECT item_ids, len(item_ids)::INTEGER AS set_size, count(*) AS baskets,
    count(*) / (FROM total) AS support
FROM (FROM singles UNION ALL FROM pairs UNION ALL FROM triples UNION ALL FROM quadruples)
GROUP BY item_ids
