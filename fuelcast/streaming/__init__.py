"""Structured Streaming jobs that keep tables up to date and handle arbitrarily late reports."""
