"""Structured Streaming jobs that incrementally update the warehouse from the transaction feed."""
