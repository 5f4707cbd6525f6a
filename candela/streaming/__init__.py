"""Structured Streaming jobs that keep bar tables current."""
