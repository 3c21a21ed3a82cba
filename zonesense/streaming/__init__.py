"""Structured Streaming jobs that read voice record files from a landing directory."""
