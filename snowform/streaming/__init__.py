"""Structured Streaming jobs: landing, staging, normalising and monitoring."""
