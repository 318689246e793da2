"""Transform source tables into profiles, scores and ranked leads."""
