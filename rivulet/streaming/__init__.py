"""Structured Streaming versions of the stateful jobs, chained through exactly-once file sinks."""
