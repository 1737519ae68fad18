"""Reusable DataFrame operators: newest-record picks, duplicate reports, checks, profiles, quantiles."""
