"""Structured Streaming jobs. Each recovers from its checkpoint without data loss or duplicates."""
