"""Continuous ingest of landed trip CSV files.

The file source records which files each micro-batch took in its checkpoint,
so after a stop the query resumes with the first unprocessed file. Each batch
validates its lines exactly as the batch ingest does, appends its rejected
lines to the quarantine table and upserts its winning line per trip into the
clean table; a later landing of a trip replaces an earlier one when its
(landed_at, file_name, line_no) is greater.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fareflow.operators.latest import latest_per_key
from fareflow.plans.landing import INGESTED_COLUMNS, LANDING_ORDER, quarantine_lines, valid_lines
from fareflow.sources.landing import file_lines
from fareflow.streaming.upsert import MAX_FILE_AGE, read_deltas, write_delta

BYTES_PER_BATCH = 4_000_000_000


def _process(out_root: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        lines = file_lines(batch)
        write_delta(quarantine_lines(lines), os.path.join(out_root, "quarantine"), batch_id)
        winners = latest_per_key(valid_lines(lines), "trip_id", LANDING_ORDER)
        write_delta(winners, os.path.join(out_root, "trips"), batch_id)
    return run


def start_trip_ingest(spark: SparkSession, landing_path: str, out_root: str, checkpoint: str,
                      files_per_batch: int | None = None, available_now: bool = True,
                      pattern: str = "*.csv", max_file_age: str = MAX_FILE_AGE,
                      bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    """Start ingesting CSV files as they land in ``landing_path`` (oldest files first).

    A batch takes files up to ``bytes_per_batch`` in all, so many small files
    cost no more batches than a few large ones. ``files_per_batch`` bounds it by
    their number instead.
    Files older than ``max_file_age`` relative to the newest file seen are
    skipped by the file source; the default keeps late, re-landed files.
    """
    reader = (spark.readStream.format("text").option("wholetext", "true")
              .option("pathGlobFilter", pattern).option("maxFileAge", max_file_age))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    files = reader.load(landing_path).select("value", "_metadata")
    w = (files.writeStream.foreachBatch(_process(out_root))
         .option("checkpointLocation", checkpoint).queryName("trip_ingest"))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_ingested(spark: SparkSession, out_root: str) -> DataFrame:
    """The clean trip table: one row per trip_id from its latest landing."""
    deltas = read_deltas(spark, os.path.join(out_root, "trips"))
    if deltas is None:
        raise ValueError(f"nothing ingested under {out_root}")
    return latest_per_key(deltas.drop("batch_id"), "trip_id", LANDING_ORDER).select(*INGESTED_COLUMNS)


def read_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """Every rejected line, once, with the first rule it breaks."""
    deltas = read_deltas(spark, os.path.join(out_root, "quarantine"))
    if deltas is None:
        raise ValueError(f"nothing ingested under {out_root}")
    return deltas.drop("batch_id")
