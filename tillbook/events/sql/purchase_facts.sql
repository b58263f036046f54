SELECT * FROM source_facts
