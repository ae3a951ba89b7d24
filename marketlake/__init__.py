"""marketlake: daily market data analytics on Apache Spark.

Loads vendor price bars and USD exchange rates idempotently, stages them into
typed tables, and derives daily performance, currency impact and per-asset
summary marts plus dashboard reports and data-quality checks. Every operator
is a ``DataFrame -> DataFrame`` function built from Spark's own expressions,
so the same code serves a handful of instruments or a whole market.
"""

__version__ = "0.1.0"
