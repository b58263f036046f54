WITH cohorts AS (
    SELECT user_pseudo_id, date_trunc('week', min(day))::DATE AS cohort_week,
        first(medium ORDER BY day, medium) AS first_medium
    FROM visitor_events
    WHERE day IS NOT NULL
    GROUP BY 1
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_medium) AS cohort_size FROM cohorts
)
SELECT cohort_week, first_medium, ((day - cohort_week) // 7)::INTEGER AS weeks_since,
    count(DISTINCT user_pseudo_id) AS active_users, cohort_size,
    active_users / cohort_size AS retention
FROM visitor_events JOIN sized USING (user_pseudo_id)
WHERE day IS NOT NULL
GROUP BY 1, 2, 3, 5
