"""Jobs: operators wired over a folder of Parquet tables.

Every ``run_*`` function takes a SparkSession and the folder holding the
tables (``departures.parquet``, ``dashboard_requests.parquet``,
``line_options.parquet``, ``corridor_stops.parquet``) plus its own
parameters, and returns the result DataFrame.
"""
