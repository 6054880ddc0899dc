"""rivulet: Spark jobs for water-network sensor telemetry.

The library turns device packets and attribute updates into enriched readings,
raises alerts when a sensor drifts away from the moving average of its grid cell,
archives readings, updates and alerts once per key, and answers rate and
threshold questions over monitoring metrics.  Every function takes and returns
Spark DataFrames; batch and streaming share the same column expressions.
"""

__all__ = ["session"]
