"""Structured Streaming jobs: report lines and county extracts cleaned as
files arrive, with exactly-once outputs that survive stops and restarts."""
