"""Data quality rules, the pre-publish quality gate and diagnostics for the typed tables."""
