SELECT unnest(fact) FROM flat_events WHERE origin = 'feed' AND is_purchase
