SELECT unnest(fact) FROM purchase_events WHERE shard_suffix = '20241129'
