"""Structured Streaming jobs: sector keys and counts kept current, continuous inventor-file loads."""
