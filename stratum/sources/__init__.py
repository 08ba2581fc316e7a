"""Batch scans and sinks, safe rewrites, and source extraction."""
