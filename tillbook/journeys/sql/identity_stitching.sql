WITH RECURSIVE logins AS (
    SELECT DISTINCT user_pseudo_id AS device_id, user_id FROM visitor_events WHERE user_id != ''
), reached (user_pseudo_id, device_id) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM visitor_events
    UNION
    SELECT user_pseudo_id, other.device_id
    FROM reached JOIN logins AS own USING (device_id) JOIN logins AS other USING (user_id)
), members AS (
    SELECT user_pseudo_id, min(device_id) AS person_id FROM reached GROUP BY 1
)
SELECT * FROM members JOIN (
    SELECT person_id, count(DISTINCT user_pseudo_id) AS devices,
        count(DISTINCT nullif(user_id, '')) AS accounts,
        first(medium ORDER BY event_timestamp, medium) AS first_medium
    FROM visitor_events JOIN members USING (user_pseudo_id)
    GROUP BY 1
) USING (person_id)
