"""cartwright: batch analytics for retail order data on Apache Spark.

Two workloads share the library:

* grocery baskets: reorder features per user, per product and per user-product pair,
  basket analytics, frequent itemsets and a reorder model;
* sales: a layered mart (clean dimensions, clean orders, daily sales by region and
  country), quarterly rollups and sales-record analytics.

Every transformation is a plain function from DataFrames to a DataFrame, so Catalyst
sees the whole plan. I/O (Parquet, CSV, JDBC, catalog tables) lives in
:mod:`cartwright.sources`, job compositions in :mod:`cartwright.plans` and
incremental variants in :mod:`cartwright.streaming`.
"""

__version__ = "0.1.0"
