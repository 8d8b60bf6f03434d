"""Join documents whose shingle sets are nearly equal, without missing any pair.

The universe of shingles is cut into segments, a few more than similar sets can
differ in. So two similar sets agree in whole segments, and a key for the part
of a set in each segment brings them together. Parts that many sets share
without being similar, above all empty ones, cost too much: a set with many of
them is also indexed in half as many segments of twice the size, where every
part stands under each of its neighbours with one shingle less.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.set_links import document_groups, key_members, linked_nodes, meetings, node_texts, representatives
from fareflow.llm.storage import documents, stored
from fareflow.llm.superminhash import SHINGLE, set_keys, shingle_sets
from fareflow.llm.words import mix, text_chunks

MIN_PERCENT = 80
MAX_SIZE = 1 << 40


def size_bands(min_percent: int) -> np.ndarray:
    """Smallest set size of each band. Similar sets are in one band or in two neighbouring ones."""
    edges = [1]
    while edges[-1] < MAX_SIZE:
        edges.append(max(edges[-1] + 1, -(-100 * edges[-1] // min_percent)))
    return np.array(edges)


def largest_difference(size: int, min_percent: int) -> int:
    """In how many shingles two similar sets of at most ``size`` can differ, counting both sides."""
    return 2 * size * (100 - min_percent) // (100 + min_percent)


def segment_keys(found: np.ndarray, band: int, size: int, min_percent: int) -> np.ndarray:
    """Index keys of one sorted set among the sets of two neighbouring bands, the largest of ``size`` shingles.

    Similar sets differ in at most D shingles. Of D + 1 + spare segments, more
    than ``spare`` are equal. If all equal ones are empty, then both sets have
    more than ``spare`` empty segments, and both are indexed the other way too: of
    D // 2 + 1 segments, one has at most one difference.
    """
    limit = largest_difference(size, min_percent)
    if not limit:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(found ^ np.uint64(band)))])

    def parts(n: int) -> np.ndarray:
        # Sets are sorted, so a segment is a range of the hash values and its part of the set a slice.
        place = (found >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)
        return np.searchsorted(place, np.arange(n + 1, dtype=np.uint64))

    def keys(n: int, segment: np.ndarray, content: np.ndarray) -> np.ndarray:
        return mix(content + mix(segment.astype(np.uint64) + np.uint64((band << 48) + (n << 8))))

    spare = 2 + size // 300
    n = limit + 1 + spare
    bounds = parts(n)
    full = np.flatnonzero(np.diff(bounds))
    equal = keys(n, full, sums[bounds[full + 1]] - sums[bounds[full]])
    if n - len(full) <= spare:
        return equal
    n = limit // 2 + 1
    bounds = parts(n)
    whole = sums[bounds[1:]] - sums[bounds[:-1]]
    owner = np.repeat(np.arange(n), np.diff(bounds))
    return np.concatenate([equal, keys(n, np.arange(n), whole), keys(n, owner, whole[owner] - np.diff(sums))])


def _sign(width: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                shingles, bounds = shingle_sets(texts, width)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(low, len(texts)) for c in ("doc_id", "text_hash")), pa.array(np.diff(bounds)),
                     pa.array(set_keys(shingles, bounds).view(np.int64))], ["doc_id", "text_hash", "n_shingles", "node"])

    return sign


def _index(min_percent: int, width: int):
    edges = size_bands(min_percent)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                shingles, bounds = shingle_sets(texts, width)
                bands = np.searchsorted(edges, np.diff(bounds), "right") - 1
                keys = [[segment_keys(shingles[bounds[i]:bounds[i + 1]], b, int(edges[b + 2]) - 1, min_percent)
                         for b in (band - 1, band) if b >= 0] for i, band in enumerate(bands.tolist())]
                nodes = np.repeat(batch.column("node").to_numpy()[low:low + len(texts)], [sum(map(len, k)) for k in keys])
                flat = np.concatenate([np.zeros(0, np.uint64), *(k for own in keys for k in own)])
                yield pa.RecordBatch.from_arrays([pa.array(flat.view(np.int64)), pa.array(nodes)], ["key", "node"])

    return index


def similar_documents(docs: DataFrame, min_percent: int = MIN_PERCENT, width: int = SHINGLE) -> DataFrame:
    """Join all documents with similar sets of shingles and give each its component.

    Args:
        docs: Rows with doc_id and text; other columns are ignored.
        min_percent: Least size of the common shingles in percent of the union.
        width: Words per shingle. A text with fewer words is one shingle.

    Returns:
        doc_id, n_shingles and component_id (the smallest doc_id that links reach),
        one row per input row. Null and empty texts have no shingles and no links.
        Rows that repeat a doc_id are judged by their own texts.
    """
    signed = stored(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        _sign(width), "doc_id long, text_hash long, n_shingles long, node long"), "set-sizes")
    nodes = stored(representatives(signed), "nodes")
    keyed = node_texts(docs, nodes).mapInArrow(_index(min_percent, width), "key long, node long")
    members = key_members(stored(meetings(keyed), "shared-segments"))
    texts = stored(node_texts(docs, nodes.join(members.select("node").distinct(), "node")).dropDuplicates(["node"]), "candidate-texts")
    labels = linked_nodes(members, nodes, texts, min_percent, width)
    return document_groups(signed, nodes, labels).select("doc_id", "n_shingles", "component_id")


def joined_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Join all documents that share at least 85% of their four-word shingles."""
    return similar_documents(documents(spark, folder), 85, 4)
