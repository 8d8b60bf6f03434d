"""Apply the operator's correction log to the trip table as fixes are logged.

The trip table lies in hash buckets of trip_id and is written once. Beside it
lies, in the same buckets, a summary of the fixes of each corrected trip: their
number, the last one's time, a cancel flag and the latest new value of each
field. Summaries merge with sum and max, so the table does not depend on how the
log is cut into batches. Readers join both, one row per trip on either side.

A batch reads and rewrites only the summaries in the buckets it names, so its
work follows the corrections and not the trips. It writes them to a folder of
its own and then records them in the ``versions`` table. Readers take each
bucket's summaries from the last batch recorded there, so an unfinished batch is
never seen. A replayed batch starts from the same summaries and replaces its own
folder. Older versions are no longer read and may be removed by the storage's
retention rules.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.latest import FIX_FIELDS, apply_summary, merge_fix_summaries, partial_fix_summary
from fareflow.streaming.aggregates import TRIP_SCHEMA
from fareflow.streaming.upsert import MAX_FILE_AGE

FIX_SCHEMA = ("fix_id bigint, trip_id bigint, fixed_at timestamp, action string, tip double, "
              "total_amount double, pickup_zone int, dropoff_zone int, reason string")
SUMMARY_SCHEMA = "n_fixes bigint, last_fixed_at timestamp, _cancelled int, " + ", ".join(
    f"_new_{c} struct<fixed_at: timestamp, fix_id: bigint, value: {'double' if c in ('tip', 'total_amount') else 'int'}>"
    for c in FIX_FIELDS)
VERSIONS = "batch_id bigint, bucket int, n_buckets int"
TRIPS_PER_BUCKET = 2_000_000
# The starting table's number among the batches, which count from 0.
START = -1


def _bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("trip_id"), F.lit(n_buckets)).cast("int")


def _write_version(rows: DataFrame, table: str, buckets: list[int], n_buckets: int, out_root: str, batch_id: int) -> None:
    """Write ``rows``, which fill the ``buckets``, and then record these."""
    (rows.withColumn("bucket", _bucket(n_buckets)).hint("rebalance", "bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{out_root}/{table}/batch_id={batch_id}"))
    written = rows.sparkSession.createDataFrame([(batch_id, b, n_buckets) for b in buckets], VERSIONS)
    written.coalesce(1).write.mode("overwrite").parquet(f"{out_root}/versions/written_by={batch_id}")


def _versions(spark: SparkSession, out_root: str, before: int | None = None) -> tuple[dict[int, int], int]:
    """The batch that last wrote each bucket, and the number of buckets."""
    log = spark.read.schema(VERSIONS).parquet(f"{out_root}/versions")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    rows = log.groupBy("bucket").agg(F.max("batch_id"), F.max("n_buckets")).collect()
    return {r[0]: r[1] for r in rows}, rows[0][2] if rows else 1


def _read_buckets(spark: SparkSession, out_root: str, table: str, schema: str, versions: dict[int, int]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    folders = [f"{out_root}/{table}/batch_id={batch_id}/bucket={bucket}" for bucket, batch_id in versions.items()]
    return spark.read.schema(schema).parquet(*folders)


def _read_summaries(spark: SparkSession, out_root: str, versions: dict[int, int]) -> DataFrame:
    """The summaries in the buckets of ``versions``; a bucket has none before its first fix."""
    fixed = {bucket: batch_id for bucket, batch_id in versions.items() if batch_id != START}
    return _read_buckets(spark, out_root, "fixes", f"trip_id bigint, {SUMMARY_SCHEMA}", fixed)


def write_start(trips_latest: DataFrame, out_root: str, n_buckets: int | None = None) -> None:
    """Write the starting table, one row per trip, unless an earlier run already did."""
    spark = trips_latest.sparkSession
    try:
        spark.read.schema(VERSIONS).parquet(f"{out_root}/versions")
        return
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    n_buckets = n_buckets or max(8, trips_latest.count() // TRIPS_PER_BUCKET)
    filled = [r[0] for r in trips_latest.select(_bucket(n_buckets)).distinct().collect()]
    _write_version(trips_latest, "trips", filled, n_buckets, out_root, START)


def _merge_batch(out_root: str):
    """A foreachBatch function that merges a batch of fixes into the summaries of the trips it names."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        versions, n_buckets = _versions(spark, out_root, before=batch_id)
        named = {r[0] for r in batch.select(_bucket(n_buckets)).distinct().collect()}
        touched = {bucket: last for bucket, last in versions.items() if bucket in named}
        if not touched:
            return
        new = partial_fix_summary(batch).where(_bucket(n_buckets).isin(list(touched)))
        rows = merge_fix_summaries(_read_summaries(spark, out_root, touched).unionByName(new))
        _write_version(rows, "fixes", list(touched), n_buckets, out_root, batch_id)
    return run


def start_fix_merge(spark: SparkSession, trips_latest: DataFrame, fixes_path: str, out_root: str,
                    checkpoint: str, files_per_batch: int | None = None,
                    available_now: bool = True, n_buckets: int | None = None) -> StreamingQuery:
    """Start applying fixes from Parquet files landing in ``fixes_path`` (oldest first).

    ``n_buckets`` counts only when the table is first written; by default it
    follows the number of trips.
    """
    write_start(trips_latest, out_root, n_buckets)
    reader = spark.readStream.schema(FIX_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    w = (reader.parquet(fixes_path).writeStream.foreachBatch(_merge_batch(out_root))
         .option("checkpointLocation", checkpoint).queryName("trip_fix_merge"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_fix_merged(spark: SparkSession, out_root: str) -> DataFrame:
    """The corrected trip table, without cancelled trips."""
    versions = _versions(spark, out_root)[0]
    trips = _read_buckets(spark, out_root, "trips", TRIP_SCHEMA, dict.fromkeys(versions, START))
    return apply_summary(trips, _read_summaries(spark, out_root, versions))
