"""Group documents whose sets of five-word shingles are nearly equal.

SuperMinHash signatures are cut into bands. Documents that share a band are
candidates, and a link counts only after a comparison of both whole sets. Equal
sets are one node from the start, so copies cost nothing further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.set_links import document_groups, key_members, linked_nodes, meetings, node_texts, representatives
from fareflow.llm.storage import documents, stored
from fareflow.llm.superminhash import SHINGLE, band_keys, band_places, set_keys, shingle_sets, signatures
from fareflow.llm.words import text_chunks

MIN_PERCENT = 80


def _sign(places: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                shingles, bounds = shingle_sets(texts)
                bands = band_keys(signatures(shingles, bounds), places)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(low, len(texts)) for c in ("doc_id", "text_hash")), pa.array(np.diff(bounds)),
                     pa.array(set_keys(shingles, bounds).view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * bands.shape[1], pa.int32()),
                                              pa.array(bands.reshape(-1).view(np.int64)))],
                    ["doc_id", "text_hash", "n_shingles", "node", "bands"])

    return sign


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Find each document's group of near copies.

    Args:
        docs: Rows with doc_id and text; other columns are ignored.
        min_percent: Least size of the common shingles in percent of the union.

    Returns:
        doc_id, n_shingles, component_id (the smallest doc_id that links reach)
        and kept (doc_id = component_id), one row per input row; then text_hash
        and group, a key of the component that is null without shingles. Null and empty
        texts have no shingles and no links. Rows that repeat a doc_id are judged
        by their own texts. A null doc_id is never ``kept``.

    Texts that share a band are candidates. Pairs are left uncompared only if they
    are in one component already or cannot be similar enough.
    """
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sign(band_places(min_percent)), "doc_id long, text_hash long, n_shingles long, node long, bands array<long>"), "signatures")
    nodes = stored(representatives(signed), "nodes")
    same_row = [F.col(f"s.{c}").eqNullSafe(F.col(f"r.{c}")) for c in ("doc_id", "text_hash", "node")]
    banded = signed.alias("s").join(nodes.alias("r"), same_row, "left_semi").select(F.explode("bands").alias("key"), "node")
    shared = stored(meetings(banded), "shared-bands")

    members = key_members(shared)
    texts = stored(node_texts(docs, nodes.join(members.select("node").distinct(), "node")).dropDuplicates(["node"]), "candidate-texts")
    labels = linked_nodes(members, nodes, texts, min_percent, SHINGLE)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False))
    return document_groups(signed, nodes, labels).select(
        "doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_hash", "group")


def one_per_group(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep one row of each group of near copies, the one with the smallest doc_id, and all texts without words."""
    groups = near_duplicates(docs, min_percent).where("group IS NOT NULL").groupBy("group").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")).alias("first"))
    first = stored(groups.select(F.col("first.doc_id").alias("_doc_id"), F.col("first.text_hash").alias("_hash")), "survivors")
    wordless = ~F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    found = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        first, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_hash") == F.col("_hash")), "left_semi").where(~wordless)
    # Rows that repeat both id and text are one document.
    turn = Window.partitionBy("doc_id", "_text_hash").orderBy("_text_hash")
    single = found.withColumn("_turn", F.row_number().over(turn)).where("_turn = 1").select(*docs.columns)
    return single.unionByName(docs.where(wordless))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose texts share at least 85% of their shingles."""
    return near_duplicates(documents(spark, folder), 85)
