"""Structured Streaming jobs that keep tables and rankings current."""
