"""dimflow: warehouse loading, versioning and controls on Spark.

Type 2 slowly changing dimensions (merge, insert-only and snapshot loads,
point-in-time reads and joins), delimited file copies, key-skew profiling and
salted joins, guarded and partition-level overwrites, compaction,
reconciliation, validation and micro-batch merges, all written with the
DataFrame, SQL and Structured Streaming APIs.
"""

__version__ = "0.1.0"
