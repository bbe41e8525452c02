"""Runnable batch jobs. Each takes a session and locations, and may safely be run again."""
