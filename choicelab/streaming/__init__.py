"""Structured Streaming jobs that keep preference counts current as files arrive."""
