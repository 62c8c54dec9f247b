"""Distributed epidemic-statistics engine on Apache Spark.

Feeds land as JSON envelopes on a message topic; the engine decodes them,
maintains keyed country, snapshot and daily tables, and answers the
dashboard queries (latest figures, rankings, gap-filled series, regional
totals, map features and forecasts) for every location in one job.

Subpackages: ``sources`` (topic and landed responses), ``operators``
(reusable DataFrame transforms), ``functions`` (column expressions),
``plans`` (the jobs) and ``streaming`` (Structured Streaming jobs).
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming",
           "tables"]
