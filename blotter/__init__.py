"""Incident analytics on Spark.

Parses incident records from export files or a message topic, enriches them
from the offence-code table, and maintains daily and monthly statistics and
sliding-window share anomalies per district, in batch and as Structured
Streaming jobs with retry-safe result tables.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
