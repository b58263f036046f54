SELECT event_date, event_timestamp, event_name, user_pseudo_id,
    sole['ga_session_id'].int_value AS ga_session_id,
    sole['ga_session_number'].int_value AS ga_session_number,
    sole['engagement_time_msec'].int_value AS engagement_time_msec,
    sole['page_location'].string_value AS page_location,
    sole['page_title'].string_value AS page_title,
    sole['medium'].string_value AS medium,
    coalesce(
        sole['value'].double_value, sole['value'].float_value, sole['value'].int_value
    ) AS value,
    CASE
        WHEN sole['session_engaged'].int_value IS NOT NULL
            THEN CASE sole['session_engaged'].int_value WHEN 1 THEN true WHEN 0 THEN false END
        ELSE CASE sole['session_engaged'].string_value WHEN '1' THEN true WHEN '0' THEN false END
    END AS session_engaged
FROM (
    SELECT *, map_from_entries(
        [p FOR p IN event_params IF len([q FOR q IN event_params IF q.key = p.key]) = 1]
    ) AS sole
    FROM web_events
)
