"""Gold-layer star schema for reporting: dimensions, facts, bridge tables and snapshots."""
