WITH bought AS (
    SELECT *, coalesce(traffic_source_medium, '(not set)') AS medium
    FROM (FROM purchase_history UNION ALL FROM source_facts)
    WHERE event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
), members AS (
    SELECT user_pseudo_id, date_trunc('month', event_date)::DATE AS cohort_month,
        medium AS first_medium
    FROM bought
    QUALIFY row_number() OVER (PARTITION BY user_pseudo_id ORDER BY event_date, medium) = 1
), activity AS (
    SELECT cohort_month, first_medium,
        date_diff('month', cohort_month, event_date)::INTEGER AS months_since, cohort_size,
        count(DISTINCT user_pseudo_id) AS active_buyers,
        coalesce(sum(event_value_in_usd::DECIMAL(38, 10)), 0) AS amount
    FROM bought JOIN (
        SELECT *, count(*) OVER (PARTITION BY cohort_month, first_medium) AS cohort_size
        FROM members
    ) USING (user_pseudo_id)
    GROUP BY 1, 2, 3, 4
)
SELECT * EXCLUDE (amount), round(amount, 2)::DOUBLE AS value_usd,
    round(sum(amount) OVER so_far, 2)::DOUBLE AS cumulative_value_usd
FROM activity
WINDOW so_far AS (PARTITION BY cohort_month, first_medium ORDER BY months_since)
