"""Structured Streaming jobs: score rows, refresh lookups and monitor prediction errors as files arrive."""
