SELECT count(*) AS total_purchase_events, count(DISTINCT user_pseudo_id) AS distinct_users,
    min(event_date) AS earliest_date, max(event_date) AS latest_date
FROM web_events
WHERE event_name = 'purchase'
