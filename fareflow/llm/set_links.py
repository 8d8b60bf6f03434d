"""Link documents whose shingle sets are nearly equal, given keys that similar sets share.

Equal sets are one node from the start, so copies cost nothing further. Nodes
that share a key are first compared with one hub of that key. This joins large
groups at a cost of one comparison per node and key. Of the others, only sets
that can still be similar enough are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.components import components
from fareflow.llm.storage import stored
from fareflow.llm.superminhash import set_keys, shingle_sets
from fareflow.llm.words import text_chunks


def representatives(signed: DataFrame) -> DataFrame:
    """One row per distinct set: node, n_shingles, doc_id (the smallest), and which row of the documents holds it.

    ``signed`` has doc_id, text_hash, n_shingles and node.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    return signed.where("n_shingles > 0").groupBy("node", "n_shingles").agg(F.min(row).alias("row")).select(
        "node", "n_shingles", "row.doc_id", F.col("row.text_hash").alias("text_hash"))


def node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """node and text of each representative. Null doc_ids match each other."""
    texts = docs.select(F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("text_hash"), "text")
    return texts.join(nodes, F.col("of_doc").eqNullSafe(F.col("doc_id")) & (texts.text_hash == nodes.text_hash)).select("node", "text")


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name the first node of each run of equal keys to all others of the run."""
    last_key = leader = None
    for batch in batches:
        if not batch.num_rows:
            continue
        key, node = (batch.column(c).to_numpy() for c in ("key", "node"))
        start = np.concatenate([[True], key[1:] != key[:-1]])
        leaders = node[np.flatnonzero(start)][np.cumsum(start) - 1]
        if key[0] == last_key:
            leaders[key == last_key] = leader
        last_key, leader = key[-1], leaders[-1]
        met = leaders != node
        yield pa.RecordBatch.from_arrays([pa.array(x[met]) for x in (key, node, leaders)], ["key", "node", "leader"])


def meetings(keyed: DataFrame) -> DataFrame:
    """All nodes that share a key with others, each with the key's leader; the leader itself has no row.

    Args:
        keyed: key and node, both long.

    Rows of one key pass through one task as a sorted stream, so memory does not
    grow with the key.
    """
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(
        _meet, "key long, node long, leader long")


def _confirm(min_percent: int, width: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in ("a", "b"))
            for low, left in text_chunks(batch.column("text_a")):
                for more, right in text_chunks(batch.column("text_b").slice(low, len(left))):
                    at = low + more
                    sets = [shingle_sets(t, width) for t in (left.slice(more, len(right)), right)]
                    keys = [set_keys(*s).view(np.int64) for s in sets]
                    kept = np.zeros(len(right), bool)
                    for i in range(len(right)):
                        x, y = (s[bounds[i]:bounds[i + 1]] for s, bounds in sets)
                        both = len(np.intersect1d(x, y, assume_unique=True))
                        kept[i] = 100 * both >= min_percent * (len(x) + len(y) - both)
                    own = (keys[0] == a[at:at + len(right)]) & (keys[1] == b[at:at + len(right)])
                    kept &= own
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(a[at:at + len(right)][kept]), pa.array(b[at:at + len(right)][kept])], ["a", "b"])

    return confirm


def set_comparer(nodes: DataFrame, texts: DataFrame, min_percent: int, width: int) -> Callable[[DataFrame], DataFrame]:
    """A function that keeps the pairs (a, b) of nodes whose whole sets are similar enough."""

    def confirmed(pairs: DataFrame) -> DataFrame:
        sides = pairs.select("a", "b").distinct()
        for side in ("a", "b"):
            sides = sides.join(nodes.select(F.col("node").alias(side), F.col("n_shingles").alias(f"n_{side}")), side)
        sides = sides.where(f"100 * least(n_a, n_b) >= {min_percent} * greatest(n_a, n_b)").drop("n_a", "n_b")
        for side in ("a", "b"):
            sides = sides.join(texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")), side)
        return stored(sides.mapInArrow(_confirm(min_percent, width), "a long, b long"), "confirmed")

    return confirmed


def with_labels(rows: DataFrame, labels: DataFrame, node: str, label: str) -> DataFrame:
    """Add the component of each ``node``; nodes without links are their own."""
    return (rows.join(labels.select(F.col("node").alias(node), F.col("label").alias(label)), node, "left")
            .withColumn(label, F.coalesce(label, node)))


def key_members(shared: DataFrame) -> DataFrame:
    """key and node of every node that shares a key, leaders included."""
    return stored(shared.select("key", "node").union(shared.select("key", F.col("leader").alias("node")).distinct()), "key-members")


def hub_links(members: DataFrame, confirmed: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between nodes and the hubs of their keys, as far as they are needed to join components.

    The hub of a key is the node that meets most others over all its keys. In a
    group of near copies that is a text close to their common origin, so most
    copies link to it. Each node is compared with the hub it meets most often,
    then with those that are still outside its component.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("met"))
    weights = members.join(sizes, "key").groupBy("node").agg(F.sum("met").alias("weight"))
    hubs = members.join(weights, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("top")).select("key", F.col("top.node").alias("hub"))
    met = stored(members.join(hubs, "key").where("node <> hub").groupBy(F.col("node").alias("a"), F.col("hub").alias("b"))
                 .agg(F.count("*").alias("n")), "met-hubs")
    links = confirmed(met.groupBy("a").agg(F.max(F.struct("n", "b")).alias("top")).select("a", "top.b"))
    labels = components(links)
    rest = with_labels(with_labels(met, labels, "a", "label_a"), labels, "b", "label_b").where("label_a <> label_b")
    return links.union(confirmed(rest))


def _shingles(width: int):
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                found, bounds = shingle_sets(texts, width)
                nodes = np.repeat(batch.column("node").to_numpy()[low:low + len(texts)], np.diff(bounds))
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(nodes)], ["shingle", "node"])

    return shingles


def _split_keys(rows: DataFrame) -> DataFrame:
    """Rows of the keys whose nodes are not all in one component, with the size of the key's smallest set."""
    split = rows.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.min("n_shingles").alias("smallest"))
    return rows.join(split.where("low <> high").select("key", "smallest"), "key")


def rare_shingle_pairs(sets: DataFrame, min_percent: int, width: int) -> DataFrame:
    """All pairs of sets with different labels that may be similar enough, found by a rare common shingle.

    Args:
        sets: node, text, label and n_shingles.

    All shingles have one order, rarest first. Two sets that have enough in
    common share a shingle among the first few of both: more than those few
    cannot be missing from the other set.
    """
    shingles = stored(sets.select("node", "text").mapInArrow(_shingles(width), "shingle long, node long")
                      .join(sets.select("node", "label", "n_shingles"), "node"), "rare-shingles")
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("n"), (F.min("label") != F.max("label")).alias("shared"))
    order = Window.partitionBy("node").orderBy("shared", "n", "shingle")
    placed = shingles.join(spread, "shingle").withColumn("place", F.row_number().over(order)).where("shared")
    least = lambda a, b: f"ceil({min_percent} * ({a} + {b}) / {100 + min_percent})"
    first = lambda n, other: f"{n} - {least(n, other)} + 1"
    keyed = placed.selectExpr("shingle AS key", "node", "label", "n_shingles", "place").where(
        "place <= " + first("n_shingles", f"{min_percent} * n_shingles / 100"))
    near = stored(_split_keys(stored(keyed, "first-shingles")).where("place <= " + first("n_shingles", "smallest")), "near-shingles")
    near = stored(_split_keys(near.drop("smallest")), "split-shingles")
    side = lambda x: near.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "label", "n_shingles", "place")])
    return side("a").join(side("b"), "key").where(
        f"label_a < label_b AND place_a <= {first('n_shingles_a', 'n_shingles_b')} AND place_b <= {first('n_shingles_b', 'n_shingles_a')}"
    ).selectExpr("node_a AS a", "node_b AS b")


def pairs_apart(members: DataFrame, labels: DataFrame, nodes: DataFrame, texts: DataFrame, min_percent: int, width: int) -> DataFrame:
    """Pairs of nodes in different components that may be similar enough, among nodes that share a key.

    A shingle that only one of the remaining sets holds cannot be common to a
    pair. What is left of a set bounds its overlap with any other, which rules
    out most sets before any pair is formed.
    """
    named = with_labels(members, labels, "node", "label").join(nodes.select("node", "n_shingles"), "node")
    apart = stored(_split_keys(named).select("node", "label", "n_shingles").distinct(), "nodes-apart")
    shingles = texts.join(apart.select("node"), "node").mapInArrow(_shingles(width), "shingle long, node long")
    alone = shingles.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    own = alone.groupBy("node").agg(F.count("*").alias("own"))
    near = apart.join(own, "node", "left").where(f"100 * (n_shingles - coalesce(own, 0)) >= {min_percent} * n_shingles")
    return rare_shingle_pairs(stored(near.drop("own").join(texts, "node"), "near-sets"), min_percent, width)


def linked_nodes(members: DataFrame, nodes: DataFrame, texts: DataFrame, min_percent: int, width: int) -> DataFrame:
    """Components (node, label) of all nodes that share a key and at least ``min_percent`` of their shingles."""
    confirmed = set_comparer(nodes, texts, min_percent, width)
    links = hub_links(members, confirmed)
    rest = confirmed(pairs_apart(members, components(links), nodes, texts, min_percent, width))
    return components(links.union(rest))


def document_groups(signed: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Give every document its component: doc_id, text_hash, n_shingles, component_id and group (the component's key, null without shingles)."""
    grouped = with_labels(nodes.select("node", "doc_id"), labels, "node", "label")
    smallest = stored(grouped.groupBy("label").agg(F.min("doc_id").alias("component_id")), "components")
    named = stored(grouped.join(smallest, "label").select("node", "component_id", F.col("label").alias("group")), "node-components")
    return (signed.withColumn("node", F.when(F.col("n_shingles") > 0, F.col("node"))).join(named, "node", "left")
            .select("doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group"))
