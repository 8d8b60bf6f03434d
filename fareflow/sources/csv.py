"""Read trip CSV files directly with Spark's CSV reader and a declared schema.

Every field is read as text (no type inference, so no extra pass over the
files), then typed by the same column expressions as the landed-line scan:
trimmed numbers that are not plain numbers of their type become null, and
dates are accepted as yyyy-MM-dd or d/M/yyyy. Gender and time of day keep
their text as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import parsing as P

# Header names of the trip CSV files, in field order, with the column each becomes.
CSV_COLUMNS = [
    ("Trip_ID", "trip_id"), ("Cab_Driver_ID", "driver_id"), ("Gender", "gender"),
    ("PickUp_Zone_ID", "pickup_zone"), ("DropOff_Zone_ID", "dropoff_zone"),
    ("N_Passengers", "n_passengers"), ("Date", "trip_date"), ("PickUp_Time", "pickup_time"),
    ("Duration_Min", "duration_min"), ("Tip", "tip"), ("Total_Amount", "total_amount"),
]
TEXT_SCHEMA = ", ".join(f"{h} string" for h, _ in CSV_COLUMNS)


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips from headered CSV files at ``path`` (a file, folder or glob)."""
    raw = (spark.read.schema(TEXT_SCHEMA).option("header", "true").option("mode", "PERMISSIVE")
           .option("nullValue", "").option("emptyValue", "").csv(path))
    cols = []
    for i, (header, name) in enumerate(CSV_COLUMNS):
        text = F.col(header)
        if i in P.INT_FIELDS:
            cols.append(P.parse_integer(P.number_field(text), P.INT_FIELDS[i][1]).alias(name))
        elif i == P.TRIP_ID:
            cols.append(P.parse_integer(P.number_field(text), "bigint").alias(name))
        elif i in P.DECIMAL_FIELDS:
            cols.append(P.parse_decimal(P.number_field(text)).alias(name))
        elif i == P.DATE:
            cols.append(P.parse_date(P.raw_field(text)).alias(name))
        else:
            cols.append(P.raw_field(text).alias(name))
    return raw.select(*cols)
