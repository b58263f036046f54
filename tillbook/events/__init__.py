"""Row-level views of the raw events: purchases, line items, orders and parameters."""
