"""Column names shared across jobs as grouping and join keys."""

USER = "user_pseudo_id"
SESSION = "ga_session_id"

# Version number of a restated purchase; higher values are newer.
VERSION = "restatement_id"

# Merge key for purchases. Loads do not enforce uniqueness, so the table may have duplicate keys.
FACT_KEY = ("event_date", USER, SESSION, "event_timestamp")
