"""Structured Streaming jobs: staging, monitoring and publishing rows as they arrive."""
