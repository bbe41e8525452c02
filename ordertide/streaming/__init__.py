"""Structured Streaming jobs that update output tables as files arrive."""
