"""Operators that clean, score, de-duplicate, tokenize and shard text for model training."""
