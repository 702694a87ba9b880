"""Scheduled pipeline jobs, one per layer."""
