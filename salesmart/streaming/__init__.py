"""Structured Streaming jobs over the sales extract as it lands."""
