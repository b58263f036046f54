SELECT * FROM appended_facts
