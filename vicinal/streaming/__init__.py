"""Structured Streaming jobs that keep collections, indexes and search results up to date."""
