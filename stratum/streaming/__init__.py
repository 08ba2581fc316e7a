"""Structured Streaming: the weather medallion and broker topics."""
