"""Claim models trained on point-in-time data, as of when each claim was reported."""
