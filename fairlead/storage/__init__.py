"""Shared folders, checkpoints and tables that persist between job runs."""
