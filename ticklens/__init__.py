"""ticklens: market price tick analytics on Apache Spark.

The library decodes and validates JSON price messages (from Kafka, a landed
topic table or JSON-lines files), and computes sliding-window mean prices, the
most profitable symbol per window, per-window and cumulative traded-volume
leaderboards, feed-quality reports and console-style report lines.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark
built-in expressions, so the same code serves batch tables and Structured
Streaming.  Functions take paths and parameters as arguments; nothing here
sets a master, a time zone or collects unbounded data to the driver.
"""

__version__ = "0.1.0"
