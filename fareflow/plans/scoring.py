"""Score newly landed trips with a least-squares fare model fitted on the trip history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.operators import encoding as enc
from fareflow.operators.regression import fit_least_squares
from fareflow.plans.landing import ingest_lines
from fareflow.sources import tables


def score_new_trips(history: DataFrame, new_trips: DataFrame) -> DataFrame:
    """Fit on every usable history row, then score the new trips whose six numbers are present.

    Levels come from the history; a new level has all-zero indicators.
    """
    rows = enc.model_rows(history)
    levels = enc.discover_levels(rows, enc.CATEGORICAL_FEATURES)
    fit = fit_least_squares(enc.design(rows, levels), enc.feature_names(levels), enc.CATEGORICAL_FEATURES)
    scored = fit.predict(enc.scoring_rows(new_trips), "predicted_amount", levels)
    return scored.select("trip_id", "predicted_amount", F.col(enc.LABEL).alias("actual_amount"))


def fare_scoring_new_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted fares of the trips in the landed CSV drops (latest landing per trip)."""
    return score_new_trips(tables.trips(spark, folder), ingest_lines(tables.trip_files(spark, folder)))


def write_scored_trips(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the scored new trips to a table."""
    fare_scoring_new_trips(spark, folder).write.mode("overwrite").parquet(out_path)
