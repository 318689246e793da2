"""Compliance audits verifying that current and past deliveries contain only contactable people."""
