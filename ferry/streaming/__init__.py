"""Structured Streaming jobs that keep exchange tables current."""
