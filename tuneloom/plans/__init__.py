"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

They connect the operators and jobs to the tables defined in `tuneloom.sources.tables`. Queries that
write output use a new scratch directory and read their result back from it.
"""
