"""Batch and streaming analytics for a motor-racing results archive, built on PySpark.

The library loads the archive's eight raw datasets into a typed, audit-stamped processed
layer, joins them into one wide results table, ranks drivers and teams per season, and
answers reporting, data-quality, lap-timing, rating and streaming questions over them.
Every transform is a DataFrame-to-DataFrame function made of Spark built-ins, so Catalyst
plans it and the same code runs on a laptop or a cluster.

Subpackages:

* ``sources``   declared raw schemas, raw readers and Parquet sinks
* ``functions`` column expressions shared by the transforms (text parsing, names)
* ``operators`` the transforms themselves, grouped by subject
* ``plans``     end-to-end jobs that read a raw root, run transforms and write tables
* ``streaming`` live-timing jobs on Structured Streaming
"""

__version__ = "0.1.0"
