"""fareflow: trip analytics for cab fleets on Apache Spark.

Every job is a function from DataFrames (or table paths) to a DataFrame, so
Catalyst can prune columns, push filters into the Parquet scan and plan the
shuffles. Nothing collects trip rows to the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
