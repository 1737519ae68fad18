"""Column expressions used across the models."""
