"""Event version history: loading, point-in-time queries and validation."""
