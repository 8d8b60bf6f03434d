"""Landed CSV drops: permissive scan, validated ingest, quarantine and per-file audit.

Everything works on the landed-line table (file_name, landed_at, line_no,
line), which ``fareflow.sources.landing`` also builds from a folder of CSV
files. Parsing is pure column expressions; the only shuffle of the ingest is
the final latest-per-trip aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.functions import parsing as P
from fareflow.functions.calendar import year_month
from fareflow.functions.cleaning import GENDERS
from fareflow.operators.latest import latest_per_key
from fareflow.sources import tables

TRIP_FIELDS = ["trip_id", "driver_id", "gender", "pickup_zone", "dropoff_zone", "n_passengers",
               "trip_date", "pickup_time", "duration_min", "tip", "total_amount"]
INGESTED_COLUMNS = TRIP_FIELDS + ["file_name", "landed_at"]
LANDING_ORDER = ["landed_at", "file_name", "line_no"]


def spread_small_input(df: DataFrame) -> DataFrame:
    """Round-robin a frame over the cluster's cores when it arrives in fewer partitions
    (a single landed file, one row group); parsing is CPU-bound, so one task per
    core beats one task in all. Large inputs keep their partitioning."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines other than each file's header (line 1) and empty lines, with fields split out."""
    text = P.strip_cr(F.col("line"))
    return (spread_small_input(lines).withColumn("_text", text)
            .where((F.col("line_no") > 1) & (F.col("_text") != ""))
            .withColumn("_f", P.split_fields(F.col("_text"))))


def _field(i: int):
    return F.get(F.col("_f"), i)


def scan_lines(lines: DataFrame) -> DataFrame:
    """Permissive typed read: missing fields null, extra fields ignored, bad values null."""
    d = data_lines(lines)
    cols = [F.col("file_name"), F.col("line_no"),
            P.parse_integer(P.number_field(_field(P.TRIP_ID)), "bigint").alias("trip_id")]
    for i in range(1, P.N_FIELDS):
        if i in P.INT_FIELDS:
            name, typ = P.INT_FIELDS[i]
            cols.append(P.parse_integer(P.number_field(_field(i)), typ).alias(name))
        elif i in P.DECIMAL_FIELDS:
            cols.append(P.parse_decimal(P.number_field(_field(i))).alias(P.DECIMAL_FIELDS[i]))
        elif i == P.DATE:
            cols.append(P.parse_date(P.raw_field(_field(i))).alias("trip_date"))
        elif i == P.GENDER:
            cols.append(P.raw_field(_field(i)).alias("gender"))
        elif i == P.TIME:
            cols.append(P.raw_field(_field(i)).alias("pickup_time"))
    return d.select(*cols).select("file_name", "line_no", *TRIP_FIELDS)


def trip_csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The landed CSV lines read into typed trip columns without rejecting any line."""
    return scan_lines(tables.trip_files(spark, folder))


def _checked(lines: DataFrame) -> DataFrame:
    """Data lines with cleaned fields, typed values and the first rule each one breaks.

    Three projections (clean, type, judge) keep every field expression single:
    the optimizer does not merge projections that would duplicate them, so
    generated code stays small.
    """
    d = data_lines(lines)
    cleaned = d.select("file_name", "landed_at", "line_no", "line", F.size("_f").alias("_nf"),
                       *[P.clean_field(_field(i)).alias(f"_c{i}") for i in range(P.N_FIELDS)])
    c = {i: F.col(f"_c{i}") for i in range(P.N_FIELDS)}
    typed_cols = {"trip_id": P.parse_integer(c[P.TRIP_ID], "bigint"),
                  "trip_date": P.parse_date(c[P.DATE]),
                  "gender": F.when(F.upper(c[P.GENDER]).isin(*GENDERS), F.upper(c[P.GENDER])),
                  "pickup_time": F.when(F.lower(c[P.TIME]).isin("day", "night"), F.initcap(c[P.TIME]))}
    for i, (name, typ) in P.INT_FIELDS.items():
        typed_cols[name] = P.parse_integer(c[i], typ)
    for i, name in P.DECIMAL_FIELDS.items():
        typed_cols[name] = P.parse_decimal(c[i])
    typed = cleaned.select("*", *[e.alias(n) for n, e in typed_cols.items()])
    number_ok = F.lit(True)
    for i, (name, _) in P.INT_FIELDS.items():
        ok = F.col(name).isNotNull() if i != P.DURATION else (F.col(name) >= 0)
        number_ok = number_ok & (c[i].isNull() | ok)
    for i, name in P.DECIMAL_FIELDS.items():
        number_ok = number_ok & (c[i].isNull() | F.col(name).isNotNull())
    date_ok = c[P.DATE].isNull() | F.col("trip_date").isNotNull()
    reason = (F.when(F.col("_nf") != P.N_FIELDS, F.lit("field_count"))
              .when(F.col("trip_id").isNull(), F.lit("trip_id"))
              .when(~date_ok, F.lit("date"))
              .when(~F.coalesce(number_ok, F.lit(False)), F.lit("number")))
    return typed.select("file_name", "landed_at", "line_no", "line", reason.alias("reason"), *TRIP_FIELDS)


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines, as stored, with the first rule each breaks."""
    return _checked(lines).where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")


def trip_csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines the ingest rejects, each with the first validation rule it breaks."""
    return quarantine_lines(tables.trip_files(spark, folder))


def valid_lines(lines: DataFrame) -> DataFrame:
    """Lines passing every rule, normalised, with their landing coordinates."""
    return _checked(lines).where(F.col("reason").isNull()).select(
        *TRIP_FIELDS, "file_name", "landed_at", "line_no")


def ingest_lines(lines: DataFrame) -> DataFrame:
    """One row per trip_id from the latest landing (landed_at, then file_name, then line_no)."""
    v = valid_lines(lines)
    latest = latest_per_key(v, "trip_id", LANDING_ORDER)
    return latest.select(*INGESTED_COLUMNS)


def trip_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The clean, typed, one-row-per-trip table from all landed lines."""
    return ingest_lines(tables.trip_files(spark, folder))


def trip_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: data lines, valid and rejected lines, and valid lines of known or new trips.

    Valid lines meet the distinct known trip ids with a left semi-style join;
    the trip table side is first reduced to distinct ids.
    """
    lines = tables.trip_files(spark, folder)
    files = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    checked = _checked(lines)
    known_ids = tables.trips(spark, folder).select("trip_id").distinct().withColumn("_known", F.lit(1))
    marked = checked.join(known_ids, "trip_id", "left")
    per_file = marked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNull() & F.col("_known").isNotNull(), 1)).alias("n_known"))
    j = files.join(per_file, "file_name", "left")
    zero = F.lit(0).cast("long")
    n_lines = F.coalesce("n_lines", zero)
    n_valid = F.coalesce("n_valid", zero)
    n_known = F.coalesce("n_known", zero)
    return j.select("file_name", "landed_at", n_lines.alias("n_lines"), n_valid.alias("n_valid"),
                    (n_lines - n_valid).alias("n_rejected"), n_known.alias("n_known"),
                    (n_valid - n_known).alias("n_new"))


def write_ingest(lines: DataFrame, out_root: str) -> None:
    """Write the clean table (partitioned by trip month) and the quarantine table under ``out_root``.

    Both are pure functions of the landed lines, so a rerun after a stop
    rewrites the same tables; ``fareflow.streaming.ingest`` is the incremental form.
    """
    clean = ingest_lines(lines).withColumn("trip_month", year_month("trip_date"))
    clean.write.mode("overwrite").partitionBy("trip_month").parquet(f"{out_root}/trips")
    quarantine_lines(lines).write.mode("overwrite").parquet(f"{out_root}/quarantine")


# DuckDB SQL shared by the landing queries: data lines with their
# fields cleaned (trimmed, unquoted, empty as null), typed, and the first
# broken rule. Scan-only columns keep untrimmed text fields.
_LINES_SQL = r"""
WITH l AS (SELECT file_name, landed_at, line_no, line, regexp_replace(line, '\r$', '') AS text
           FROM trip_files),
d AS (SELECT *, string_split(text, ',') AS f FROM l WHERE line_no > 1 AND text <> ''),
c AS (SELECT *, len(f) AS nf,
        list_transform(f, lambda x: nullif(CASE WHEN length(trim(x)) >= 2 AND trim(x) LIKE '"%"'
                                      THEN substr(trim(x), 2, length(trim(x)) - 2) ELSE trim(x) END, '')) AS h,
        list_transform(f, lambda x: nullif(CASE WHEN length(x) >= 2 AND x LIKE '"%"'
                                      THEN substr(x, 2, length(x) - 2) ELSE x END, '')) AS r
      FROM d),
t AS (SELECT *,
  CASE WHEN regexp_full_match(h[1], '-?[0-9]+') THEN TRY_CAST(h[1] AS BIGINT) END AS trip_id,
  CASE WHEN regexp_full_match(h[2], '-?[0-9]+') THEN TRY_CAST(h[2] AS BIGINT) END AS driver_id,
  CASE WHEN regexp_full_match(h[4], '-?[0-9]+') THEN TRY_CAST(h[4] AS INTEGER) END AS pickup_zone,
  CASE WHEN regexp_full_match(h[5], '-?[0-9]+') THEN TRY_CAST(h[5] AS INTEGER) END AS dropoff_zone,
  CASE WHEN regexp_full_match(h[6], '-?[0-9]+') THEN TRY_CAST(h[6] AS INTEGER) END AS n_passengers,
  CASE WHEN regexp_full_match(h[7], '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(h[7], '%Y-%m-%d') AS DATE)
       WHEN regexp_full_match(h[7], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(h[7], '%d/%m/%Y') AS DATE)
  END AS trip_date,
  CASE WHEN regexp_full_match(h[9], '-?[0-9]+') THEN TRY_CAST(h[9] AS INTEGER) END AS duration_min,
  CASE WHEN regexp_full_match(h[10], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(h[10] AS DOUBLE) END AS tip,
  CASE WHEN regexp_full_match(h[11], '-?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(h[11] AS DOUBLE) END AS total_amount
  FROM c),
k AS (SELECT *,
  CASE WHEN nf <> 11 THEN 'field_count'
       WHEN trip_id IS NULL THEN 'trip_id'
       WHEN h[7] IS NOT NULL AND trip_date IS NULL THEN 'date'
       WHEN (h[2] IS NOT NULL AND driver_id IS NULL) OR (h[4] IS NOT NULL AND pickup_zone IS NULL)
         OR (h[5] IS NOT NULL AND dropoff_zone IS NULL) OR (h[6] IS NOT NULL AND n_passengers IS NULL)
         OR (h[9] IS NOT NULL AND (duration_min IS NULL OR duration_min < 0))
         OR (h[10] IS NOT NULL AND tip IS NULL) OR (h[11] IS NOT NULL AND total_amount IS NULL) THEN 'number'
  END AS reason,
  CASE WHEN upper(h[3]) IN ('M', 'F') THEN upper(h[3]) END AS norm_gender,
  CASE WHEN lower(h[8]) = 'day' THEN 'Day' WHEN lower(h[8]) = 'night' THEN 'Night' END AS norm_time
  FROM t)
"""

TRIP_CSV_SCAN_SQL = _LINES_SQL + """
SELECT file_name, line_no, trip_id, driver_id, r[3] AS gender, pickup_zone, dropoff_zone, n_passengers,
       trip_date, r[8] AS pickup_time, duration_min, tip, total_amount
FROM k
"""

TRIP_CSV_QUARANTINE_SQL = _LINES_SQL + """
SELECT file_name, line_no, line, reason FROM k WHERE reason IS NOT NULL
"""

TRIP_CSV_INGEST_SQL = _LINES_SQL + """
SELECT trip_id, driver_id, norm_gender AS gender, pickup_zone, dropoff_zone, n_passengers, trip_date,
       norm_time AS pickup_time, duration_min, tip, total_amount, file_name, landed_at
FROM (SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY landed_at DESC, file_name DESC,
                                   line_no DESC) AS rn
      FROM k WHERE reason IS NULL)
WHERE rn = 1
"""

TRIP_FILE_AUDIT_SQL = _LINES_SQL + """
, files AS (SELECT file_name, max(landed_at) AS landed_at FROM trip_files GROUP BY file_name),
per AS (SELECT file_name, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
          count(*) FILTER (WHERE reason IS NULL AND trip_id IN (SELECT trip_id FROM cab_trips)) AS n_known
        FROM k GROUP BY file_name)
SELECT f.file_name, f.landed_at, coalesce(n_lines, 0) AS n_lines, coalesce(n_valid, 0) AS n_valid,
       coalesce(n_lines, 0) - coalesce(n_valid, 0) AS n_rejected, coalesce(n_known, 0) AS n_known,
       coalesce(n_valid, 0) - coalesce(n_known, 0) AS n_new
FROM files f LEFT JOIN per USING (file_name)
"""
