"""stratocast: weather observation and forecast analytics on Apache Spark.

The library turns landed weather documents and append-only raw logs into a
star schema on a half-hour grid (latest reading per place and slot wins),
keeps it current in batch or with Structured Streaming, and computes daily
summaries, rolling features, forecast scores and data-quality reports as
composable DataFrame functions.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
