"""Data quality checks: assertions, profiling, reconciliation and source delivery audits."""
