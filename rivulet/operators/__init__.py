"""Batch operators. Each takes and returns DataFrames; stateless ones also accept streams."""
