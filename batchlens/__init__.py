"""batchlens: batch analytics and dataset upkeep on Spark DataFrames.

Subpackages:

- ``functions``: column expressions shared by the operators (Java-style
  splitting, line splitting, checked 64-bit arithmetic).
- ``sources``: reading text files and folders, writing text, and catalog
  table helpers.
- ``operators``: DataFrame-in, DataFrame-out transformations, one module per
  workload (traffic, text index, ratings, sketches, relational, cells,
  transfer, layout, lookup).
- ``plans``: whole jobs and named queries that read a folder of Parquet
  tables and compose the operators.
- ``streaming``: Structured Streaming versions of the jobs, with
  restart-safe, idempotent sinks.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
