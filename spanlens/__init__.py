"""spanlens: service-observability analytics on trace and span tables, built on Spark.

Every operator is a function from DataFrames (plus plain parameters) to a DataFrame,
expressed with Spark's own column expressions so that Catalyst can push filters into
the Parquet scans, prune nested columns and plan the shuffles.  Time-based operators
take an explicit ``as_of`` instant so that results are repeatable.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
