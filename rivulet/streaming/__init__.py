"""Structured Streaming forms of the operators: keyed running state, sources and sinks."""
