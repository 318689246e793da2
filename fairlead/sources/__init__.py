"""Reading, validating, sampling and exporting the source tables."""
