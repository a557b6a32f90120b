"""Structured Streaming ingestion of extract lines."""
