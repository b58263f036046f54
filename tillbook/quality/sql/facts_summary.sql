SELECT count(*) AS row_count, count(DISTINCT user_pseudo_id) AS distinct_users,
    min(event_date) AS earliest_date, max(event_date) AS latest_date,
    count(*) FILTER (event_value_in_usd IS NULL) AS null_value_count,
    count(*) FILTER (traffic_source_medium LIKE '%(data deleted)%') AS deleted_rows_leaked
FROM purchase_history
