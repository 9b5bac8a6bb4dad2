"""Structured Streaming jobs that keep lake tables current as files arrive."""
