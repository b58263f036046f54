SELECT * FROM unrestated_history UNION ALL SELECT * FROM latest_restated
