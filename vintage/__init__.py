"""vintage: point-in-time enrichment on Apache Spark.

Match each event with the version of a changing value that was in force
when the event happened (as-of joins on tables and streams), with the
currency-conversion jobs built on them.  See the README for the modules.
"""

__version__ = "0.1.0"
