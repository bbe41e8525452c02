"""Data sources and sinks: CSV exports, uploads, versioned tables and scratch storage."""
