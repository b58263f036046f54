WITH offered AS (
    SELECT 1 AS turn, event_date, user_pseudo_id FROM purchase_history
    UNION ALL
    SELECT 2, event_date, user_pseudo_id FROM source_facts
    WHERE event_date > (
        SELECT coalesce(max(event_date), DATE '1970-01-01') FROM purchase_history
        WHERE user_pseudo_id IS NOT NULL
    )
),
counts AS (
    SELECT batches.turn, batch,
        count(offered.turn) AS offered_rows,
        count(offered.turn) - count(event_date) AS null_date_rows,
        count(offered.turn) - count(user_pseudo_id) AS null_user_rows,
        count(offered.turn) FILTER (event_date IS NULL OR user_pseudo_id IS NULL) AS set_aside_rows
    FROM (VALUES (1, 'history'), (2, 'events')) AS batches(turn, batch)
    LEFT JOIN offered ON offered.turn = batches.turn
    GROUP BY 1, 2
),
stored AS (
    SELECT *, (sum(offered_rows - set_aside_rows) OVER (ORDER BY turn))::BIGINT AS rows_after
    FROM counts
)
SELECT batch, offered_rows, null_date_rows, null_user_rows, set_aside_rows,
    set_aside_rows > 0 AS refused,
    rows_after - if(refused, offered_rows - set_aside_rows, 0) AS rows_after_first_try,
    rows_after
FROM stored
