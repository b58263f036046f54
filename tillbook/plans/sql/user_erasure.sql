SELECT * FROM purchase_history ANTI JOIN erasure_requests USING (user_pseudo_id)
