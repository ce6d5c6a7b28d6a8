"""Structured Streaming jobs for incoming dump files, the live review feed and scoring requests."""
