SELECT stage, (SELECT count(*) FROM appended_facts) AS silver_row_count,
    sum(total_purchases)::BIGINT AS gold_total_purchases,
    (SELECT count(*) FROM appended_facts) = sum(total_purchases) AS counts_match
FROM (VALUES ('before_rebuild', 'history'), ('after_rebuild', 'appended')) AS stages (stage, facts)
LEFT JOIN reports USING (facts)
GROUP BY stage
