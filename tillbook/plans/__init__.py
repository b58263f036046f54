"""Jobs that modify the warehouse: loads, report builds, maintenance and full pipeline runs."""
