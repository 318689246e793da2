"""Table maintenance jobs: merges, refreshes and data erasure."""
