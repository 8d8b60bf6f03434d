"""Read a landing folder of trip CSV files into the landed-line table.

Each file becomes its lines with 1-based line numbers, the file's name and its
landing time (the file's modification time). A file is read whole by one task
(line numbers need the file's order); files are the unit of parallelism.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.sources.tables import LINE_COLUMNS


def file_lines(files: DataFrame) -> DataFrame:
    """Explode whole-file rows (``value`` plus ``_metadata``) into numbered lines.

    The empty piece after a final newline is not a line.
    """
    exploded = files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.posexplode(F.split(F.col("value"), "\n", -1)).alias("pos", "line"),
        F.size(F.split(F.col("value"), "\n", -1)).alias("_n"),
        F.col("value").endswith("\n").alias("_nl"))
    kept = exploded.where(~((F.col("pos") == F.col("_n") - 1) & F.col("_nl")))
    return kept.select("file_name", "landed_at", (F.col("pos") + 1).cast("int").alias("line_no"),
                       "line").select(*LINE_COLUMNS)


def read_landing_folder(spark: SparkSession, path: str, pattern: str = "*.csv") -> DataFrame:
    """The landed-line table of every CSV file in ``path`` (no schema inference: lines are text)."""
    files = (spark.read.format("text").option("wholetext", "true")
             .option("pathGlobFilter", pattern).load(path)
             .select("value", "_metadata"))
    return file_lines(files)
