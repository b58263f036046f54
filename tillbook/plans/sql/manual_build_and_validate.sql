WITH source_layer AS (
    SELECT count(*) AS source_purchase_events FROM web_events WHERE event_name = 'purchase'
), facts_layer AS (
    SELECT count(*) AS row_count, count(DISTINCT user_pseudo_id) AS distinct_users,
        min(event_date) AS earliest_date, max(event_date) AS latest_date,
        count(*) FILTER (event_value_in_usd IS NULL) AS null_value_count,
        count(*) FILTER (traffic_source_medium LIKE '%(data deleted)%') AS deleted_rows_leaked
    FROM source_facts
), report_layer AS (
    SELECT count(*) AS total_rows, count(DISTINCT report_month) AS distinct_months,
        count(DISTINCT traffic_source_medium) AS distinct_mediums,
        round(sum(purchased_value_usd), 2) AS grand_total_usd,
        sum(total_purchases)::BIGINT AS grand_total_purchases
    FROM source_report
)
SELECT *, row_count = grand_total_purchases AS counts_match
FROM source_layer POSITIONAL JOIN facts_layer POSITIONAL JOIN report_layer
