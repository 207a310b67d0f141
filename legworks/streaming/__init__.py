"""Restartable Structured Streaming flows over the landing area."""
