"""Structured Streaming jobs and the restart-safe sinks they write to."""
