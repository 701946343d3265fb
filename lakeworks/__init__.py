"""lakeworks: batch and streaming data-engineering jobs on Spark.

The package turns raw event logs, song catalogues, landed sensor files, trip
exports and an order/line-item warehouse into analysis-ready tables.  Every
job is an ordinary function over DataFrames; Spark plans and runs the work.

Sub-packages:

* ``functions`` — column expressions (epoch and calendar parts, whole numbers, keys, cents);
* ``sources``   — readers for landed text: CSV lines and folders, runs of JSON objects, gzip parts;
* ``sinks``     — writers: JSON zones, quoted CSV, bucketed keyed tables, upserts, append-only loads;
* ``operators`` — skew-safe joins, time-bucketed running values, keys, rankings, profiles, checks;
* ``plans``     — the jobs, one module per area (events, staging, music, lake, rental, ssb, orders, trips);
* ``streaming`` — Structured Streaming loads that resume from their checkpoints.
"""

__all__ = ["functions", "operators", "plans", "session", "sinks", "sources", "streaming"]
