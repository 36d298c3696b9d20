"""Engagement analytics for social feeds on Apache Spark.

Daily user exports with nested posts, tags and comments are merged into four staging tables. Marts,
data quality checks, dashboard metrics, streaming jobs and models are built on those tables.
"""

__version__ = "0.1.0"
