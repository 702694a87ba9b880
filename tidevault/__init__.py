"""Spec-driven Spark jobs that load insurance events into a data vault and a star schema."""

__version__ = "0.1.0"
