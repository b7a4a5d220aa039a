"""Structured Streaming jobs over the landing zone, the fetch log and the portal captures."""
