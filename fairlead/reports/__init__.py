"""Aggregates over profiles, leads and raw activity, and the dashboard document."""
