"""Declarative specs for the topics, vault tables and star schemas that drive the jobs."""
