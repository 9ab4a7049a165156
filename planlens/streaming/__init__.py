"""Structured Streaming jobs that process crawled pages as they arrive."""
