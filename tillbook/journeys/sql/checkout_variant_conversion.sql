WITH exposed AS (
    SELECT user_pseudo_id, list(DISTINCT variants[1]) AS seen, min(event_timestamp) AS first_seen
    FROM (
        SELECT *,
            [p.value.string_value FOR p IN event_params IF p.key = 'checkout_variant'] AS variants
        FROM visitor_events
    )
    WHERE event_name = 'begin_checkout' AND len(variants) = 1 AND variants[1] IS NOT NULL
    GROUP BY 1
), counts AS (
    SELECT CASE WHEN len(seen) = 1 THEN seen[1] END AS "variant", count(*) AS users,
        count(*) FILTER (EXISTS (
            FROM visitor_events AS p
            WHERE p.user_pseudo_id = exposed.user_pseudo_id AND p.event_name = 'purchase'
                AND p.event_timestamp >= first_seen
        )) AS buyers
    FROM exposed
    GROUP BY 1
)
SELECT "variant", users, buyers, buyers / users AS conversion_rate,
    (buyers + z * z / 2 - z * sqrt(spread + z * z / 4)) / (users + z * z) AS rate_low,
    (buyers + z * z / 2 + z * sqrt(spread + z * z / 4)) / (users + z * z) AS rate_high
FROM (SELECT *, 1.96::DOUBLE AS z, buyers * (users - buyers) / users AS spread FROM counts)
