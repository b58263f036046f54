SELECT event_date, user_pseudo_id, ga_session_id, event_timestamp, count(*) AS row_count,
    count(DISTINCT (traffic_source_medium, event_value_in_usd, total_items)) AS versions,
    event_date IS NOT NULL AND user_pseudo_id IS NOT NULL
        AND ga_session_id IS NOT NULL AND event_timestamp IS NOT NULL AS mergeable
FROM purchase_history
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1
