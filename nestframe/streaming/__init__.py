"""Structured Streaming jobs that keep registry roll-ups current as rows arrive."""
