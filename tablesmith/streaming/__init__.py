"""Structured Streaming jobs that survive stops and restarts (see ``tablesmith.streaming.jobs``)."""
