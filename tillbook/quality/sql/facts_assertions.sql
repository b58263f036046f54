SELECT 'event_date_not_null' AS assertion, * FROM purchase_history WHERE event_date IS NULL
UNION ALL SELECT 'user_pseudo_id_not_null', * FROM purchase_history WHERE user_pseudo_id IS NULL
UNION ALL SELECT 'value_not_negative', * FROM purchase_history WHERE event_value_in_usd < 0
