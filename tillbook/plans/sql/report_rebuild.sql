SELECT * FROM history_report
