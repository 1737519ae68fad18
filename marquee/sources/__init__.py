"""Readers of landed tables, landing jobs, seed files and sinks."""
