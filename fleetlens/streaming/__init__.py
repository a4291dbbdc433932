"""Structured Streaming jobs that keep tables current as exports arrive."""
