SELECT l.file_name, count(*) AS lines, count(defect) AS unreadable_lines,
    count(event_name) AS purchases,
    count(event_name) FILTER (day IS NULL) AS bad_day,
    count(event_name) FILTER (user_pseudo_id IS NULL) AS null_user,
    count(event_name) FILTER (event_value_in_usd < 0) AS negative_value,
    unreadable_lines + bad_day + null_user + negative_value = 0 AS passed
FROM checked_lines AS l
LEFT JOIN (FROM flat_events WHERE event_name = 'purchase' AND NOT deleted) USING (line_id)
GROUP BY 1
