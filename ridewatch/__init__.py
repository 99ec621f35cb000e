"""ridewatch: outlier detection for ride-trip tables and event streams on Apache Spark.

Trips arrive as JSON messages on a topic. They are decoded, typed, validated,
turned into seven numeric features and scored by an Isolation Forest. Scored
trips are written to a partitioned Parquet lake and routed to an alert or a
normal topic. Every transform is a DataFrame -> DataFrame function without
actions, so it runs unchanged on a table or inside a Structured Streaming
micro-batch.
"""

__version__ = "0.1.0"
