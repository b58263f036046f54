SELECT * EXCLUDE (facts),
    coalesce(report_month IN (SELECT report_month FROM purchase_events), false) AS refreshed
FROM reports
WHERE facts = 'both'
