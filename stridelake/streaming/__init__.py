"""Incremental (Structured Streaming) versions of the bronze and silver loads."""
