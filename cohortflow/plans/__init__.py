"""End-to-end jobs over the input tables.

Each job takes a ``SparkSession`` and the folder holding the input Parquet
tables and returns its result as a DataFrame. Jobs that publish tables write
them to the catalog and return a scan of what was written.
"""
