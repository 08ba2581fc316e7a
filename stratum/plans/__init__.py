"""Fact builders, layer loads, and jobs of ``(spark, root)`` over stored tables."""
