SELECT l.file_name,
    CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN event_name IS DISTINCT FROM 'purchase' THEN 'other_event'
        WHEN day IS NULL THEN 'invalid_day'
        WHEN deleted THEN 'deleted'
        ELSE 'loadable'
    END AS status,
    count(*) AS lines, min(line_id) AS first_line_id
FROM checked_lines AS l LEFT JOIN flat_events USING (line_id)
GROUP BY 1, 2
