"""Structured Streaming forms of the event cleansing and the daily case counts."""
