"""Structured Streaming jobs. Their results do not depend on batching, arrival order or restarts."""
