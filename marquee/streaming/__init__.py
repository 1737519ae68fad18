"""Streaming jobs over landed envelopes."""
