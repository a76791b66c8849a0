"""Structured Streaming jobs that keep feed statistics current as files land."""
