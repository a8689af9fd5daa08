"""headwise: transit headway reliability analytics on Apache Spark.

The package turns a table of vehicle departures into per-stop headway
statistics, service tiers found by k-means, reliability classes, data-quality
reports and precomputed dashboard selections.  Everything is a DataFrame
transformation: operators take and return DataFrames, plans wire operators
into jobs over a folder of Parquet tables, and streaming holds the
Structured Streaming variants.
"""

__version__ = "0.1.0"
