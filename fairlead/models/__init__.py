"""Models trained on member, registration and message data."""
