SELECT * EXCLUDE (facts) FROM reports WHERE facts = 'appended'
