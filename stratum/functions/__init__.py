"""Column expressions: dates and batch stamps, key lists, fingerprints, salts and JSON payloads."""
