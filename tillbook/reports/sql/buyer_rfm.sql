WITH buyers AS (
    SELECT user_pseudo_id,
        (max(max(event_date)) OVER () - max(event_date))::INTEGER AS recency_days,
        count(*) AS frequency,
        round(coalesce(sum(event_value_in_usd::DECIMAL(38, 10)), 0), 2)::DOUBLE AS monetary_usd,
        count(*) OVER () AS total
    FROM purchase_history
    WHERE event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
    GROUP BY 1
)
SELECT * EXCLUDE (total),
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // total)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // total)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY monetary_usd) - 1) // total)::INTEGER AS monetary_score
FROM buyers
