SELECT * FROM source_report
