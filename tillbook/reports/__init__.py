"""Reports on mediums, items and buyers, computed from the facts or from the raw events."""
