WITH visits AS (
    SELECT medium,
        min(event_timestamp) FILTER (event_name = 'view_item') AS viewed_at,
        list(event_timestamp) FILTER (event_name = 'add_to_cart') AS carts,
        list(event_timestamp) FILTER (event_name = 'begin_checkout') AS checkouts,
        list(event_timestamp) FILTER (event_name = 'purchase') AS purchases
    FROM visitor_events
    WHERE ga_session_id IS NOT NULL
    GROUP BY user_pseudo_id, ga_session_id, medium
), chains AS (
    SELECT *, list_min([t FOR t IN carts IF t >= viewed_at]) AS carted_at,
        list_min([u FOR u IN checkouts IF u >= carted_at]) AS checked_out_at,
        list_min([v FOR v IN purchases IF v >= checked_out_at]) AS purchased_at
    FROM visits
)
SELECT medium AS traffic_source_medium, count(*) AS visits, count(viewed_at) AS viewed,
    count(carted_at) AS carted, count(checked_out_at) AS checked_out,
    count(purchased_at) AS purchased
FROM chains
GROUP BY 1
