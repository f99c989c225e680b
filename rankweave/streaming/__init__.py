"""Structured Streaming jobs that keep ratings, counts, predictions and models up to date."""
