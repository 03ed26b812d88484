"""Spark-native marts and reports for online healthcare consultation data.

The package is a set of DataFrame-to-DataFrame functions; the caller owns the
SparkSession. ``sources`` reads and writes tables, ``functions`` holds column
expressions, ``operators`` holds the mart builders and reports, ``plans``
holds the runnable jobs (ETL, sync, publish) and ``streaming`` the
Structured Streaming jobs.
"""

__version__ = "0.1.0"
