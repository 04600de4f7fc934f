"""Structured Streaming jobs. Each stores its state in tables and applies every micro-batch exactly once."""
