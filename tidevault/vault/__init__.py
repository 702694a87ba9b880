"""The raw data vault: hubs, satellites, links and entity history."""
