"""Schema-level reports on the trip table: profile, month names and model column kinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.functions.calendar import month_name
from fareflow.sources import tables

CATEGORICAL_TYPES = (T.StringType, T.DateType)


def table_profile(df: DataFrame) -> DataFrame:
    """Each column's position, short type name, the row count and its non-null count.

    One aggregate pass computes every count; ``stack`` turns the single wide
    row into one row per column.
    """
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("_n"),
                    *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)])
    parts = ", ".join(f"{i + 1}, '{f.name}', '{f.dataType.simpleString()}', _c{i}"
                      for i, f in enumerate(fields))
    return counts.selectExpr(
        f"stack({len(fields)}, {parts}) AS (position, column_name, data_type, non_null)", "_n"
    ).select(F.col("position").cast("int"), "column_name", "data_type",
             F.col("_n").alias("n_rows"), F.col("non_null").cast("long"))


def trip_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each trip column's position, type, the row count and its non-null count."""
    return table_profile(tables.trips(spark, folder))


TRIP_TABLE_PROFILE_SQL = """
SELECT * FROM (VALUES
  (1, 'trip_id', 'bigint'), (2, 'driver_id', 'bigint'), (3, 'gender', 'string'),
  (4, 'pickup_zone', 'int'), (5, 'dropoff_zone', 'int'), (6, 'n_passengers', 'int'),
  (7, 'trip_date', 'date'), (8, 'pickup_time', 'string'), (9, 'duration_min', 'int'),
  (10, 'tip', 'double'), (11, 'total_amount', 'double'), (12, 'recorded_at', 'timestamp')
) v(position, column_name, data_type)
JOIN (UNPIVOT (SELECT count(*) AS n_rows, count(trip_id) AS trip_id, count(driver_id) AS driver_id,
    count(gender) AS gender, count(pickup_zone) AS pickup_zone, count(dropoff_zone) AS dropoff_zone,
    count(n_passengers) AS n_passengers, count(trip_date) AS trip_date, count(pickup_time) AS pickup_time,
    count(duration_min) AS duration_min, count(tip) AS tip, count(total_amount) AS total_amount,
    count(recorded_at) AS recorded_at FROM cab_trips)
  ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE non_null) u USING (column_name)
"""


def with_month_name(df: DataFrame, date_column: str = "trip_date") -> DataFrame:
    """Add ``month``, the full English month name of ``date_column``; other columns unchanged."""
    return df.withColumn("month", month_name(date_column))


def trip_month_name(spark: SparkSession, folder: str) -> DataFrame:
    """Every trip with the full English month name of its date added."""
    return with_month_name(tables.trips(spark, folder))


TRIP_MONTH_NAME_SQL = """
SELECT *, CASE WHEN trip_date IS NULL THEN NULL ELSE strftime(trip_date, '%B') END AS month FROM cab_trips
"""


def drop_column(df: DataFrame, column: str) -> DataFrame:
    """Drop a column, failing if it is absent (Spark's ``drop`` would silently do nothing)."""
    if column not in df.columns:
        raise ValueError(f"cannot drop column {column!r}: not in {df.columns}")
    return df.drop(column)


def column_kinds(df: DataFrame) -> list[tuple[int, str, str]]:
    """(position, name, kind) per column: strings and dates are categorical, the rest numerical."""
    return [(i + 1, f.name,
             "categorical" if isinstance(f.dataType, CATEGORICAL_TYPES) else "numerical")
            for i, f in enumerate(df.schema.fields)]


def numerical_columns(df: DataFrame) -> DataFrame:
    """The numerical columns of ``df`` in input order."""
    return df.select(*[n for _, n, k in column_kinds(df) if k == "numerical"])


def categorical_columns(df: DataFrame) -> DataFrame:
    """The categorical (string and date) columns of ``df`` in input order."""
    return df.select(*[n for _, n, k in column_kinds(df) if k == "categorical"])


def model_input_columns(trips: DataFrame, drop: str = "trip_date") -> DataFrame:
    """The model's input: month name added at the end, the date column dropped."""
    return drop_column(with_month_name(trips), drop)


def trip_feature_kinds(spark: SparkSession, folder: str, drop: str = "trip_date") -> DataFrame:
    """Each model input column with its position and kind; depends only on the schema."""
    prepared = model_input_columns(tables.trips(spark, folder), drop)
    schema = "position INT, column_name STRING, kind STRING"
    return spark.createDataFrame(column_kinds(prepared), schema)
