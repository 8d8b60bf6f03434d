"""Score documents by how probable a language model of the collection finds them.

The model is prediction by partial matching (``context_trie``), trained on every
training document, adapted by each document's own words, and compared with a plain word-frequency model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareflow.llm.context_trie import ORDER, ScoreTable, Trie, tail, text_grams
from fareflow.llm.storage import documents, stored
from fareflow.llm.words import Words, hash_words, split_words, text_chunks

LOG10 = np.log(10)
# Every task holds the scores of about this many grams, the most frequent ones, and the
# counts of words that make up at least WORD_SHARE of all: at most 1 million. All others are joined.
HELD_GRAMS = 2_000_000
WORD_SHARE = 1e-6
# Grams that agree in this many bytes before the symbol are scored in one task, which
# holds the counts of shorter contexts as a whole: at most 256**SHARED grams.
SHARED = 3
WALK_GRAMS = 1_000_000
# Texts of about this size look up their rarer grams together.
CHUNK_BYTES = 1 << 20
# How far a document's own earlier words adapt the model: up to OWN_WEIGHT of each
# word's probability, half of that once OWN_DELAY words have been read.
OWN_WEIGHT = 0.1
OWN_DELAY = 20
# Distinct keys a task gathers before it hands them on.
FLUSH_KEYS = 3_000_000


def _merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts])
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[at], np.add.reduceat(counts, at) if len(keys) else counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and byte grams of a task's training texts; grams of held-out texts are listed with 0."""
    held: dict[bool, list] = {False: [], True: []}

    def flush() -> Iterator[pa.RecordBatch]:
        for gram, parts in held.items():
            if parts:
                keys, counts = _merge(parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), gram)), pa.array(keys.view(np.int64)), pa.array(counts)],
                    ["gram", "key", "n"])
                parts.clear()

    for batch in batches:
        for held_out in (False, True):
            rows = batch.filter(pc.equal(batch.column("held_out"), held_out))
            for _, texts in text_chunks(rows.column("text")):
                words = split_words(texts)
                keys, n = np.unique(text_grams(words, 0, len(texts))[0], return_counts=True)
                held[True].append((keys, n * (not held_out)))
                if not held_out:
                    held[False].append(np.unique(hash_words(words), return_counts=True))
        if sum(len(k) for parts in held.values() for k, _ in parts) > FLUSH_KEYS:
            for parts in held.values():
                parts[:] = [_merge(parts)] if parts else []
            if sum(len(k) for parts in held.values() for k, _ in parts) > FLUSH_KEYS // 2:
                yield from flush()
    yield from flush()


def count_corpus(rows: DataFrame) -> DataFrame:
    """(gram, key, n): occurrences in the training texts of every word hash there and of every byte gram in ``rows``."""
    counts = rows.select("text", "held_out").mapInArrow(_count, "gram boolean, key long, n long")
    return stored(counts.groupBy("gram", "key").agg(F.sum("n").alias("n")), "corpus-counts")


def _arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = df.select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def _walker(shared):
    """Score grams that arrive sorted by their last SHARED context bytes."""

    def score(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        seen = n > 0
        longer = [_merge([(tail(keys[seen], k + 1), n[seen])]) for k in range(SHARED, ORDER + 1)]
        scores = Trie([*shared.value, *longer]).walk(keys)
        yield from pa.table({"key": table["key"], "n": table["n"], "score": pa.array(scores, pa.float32())}).to_batches()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= WALK_GRAMS:
                table = pa.Table.from_batches(held)
                context = table["context"].to_numpy()
                # The last context may go on in the next batch.
                whole = int(np.searchsorted(context, context[-1]))
                if whole:
                    yield from score(table.slice(0, whole))
                    held = table.slice(whole).to_batches()
        if held:
            yield from score(pa.Table.from_batches(held))

    return walk


def score_grams(counts: DataFrame) -> DataFrame:
    """(key, n, score): the context trie's log10 probability of every gram, from the counts of all grams."""
    grams = counts.where("gram").select("key", "n")
    masks = F.array(*[F.lit((1 << 8 * (k + 1)) - 1) for k in range(SHARED)])
    table = (grams.where("n > 0").select(F.posexplode(masks).alias("order", "mask"), "key", "n")
             .groupBy("order", F.col("key").bitwiseAND(F.col("mask")).alias("key")).agg(F.sum("n").alias("n"))).toArrow()
    order, keys, n = (table[c].to_numpy() for c in ("order", "key", "n"))
    shared = counts.sparkSession.sparkContext.broadcast(
        [_merge([(keys[order == k].view(np.uint64), n[order == k])]) for k in range(SHARED)])
    context = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * SHARED) - 1))
    sorted_grams = grams.withColumn("context", context).repartition("context").sortWithinPartitions("context")
    return stored(sorted_grams.mapInArrow(_walker(shared), "key long, n long, score float"), "gram-scores")


def held_above(grams: DataFrame) -> int:
    """The count above which about HELD_GRAMS grams lie."""
    seen = grams.where("n > 0")
    kinds = seen.count()
    if kinds <= HELD_GRAMS:
        return 0
    return seen.agg(F.percentile_approx("n", 1 - HELD_GRAMS / kinds, 100_000)).first()[0]


def earlier_copies(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """How often each word has occurred before in its own text."""
    order = np.lexsort((keys, owner))
    fresh = np.ones(len(keys), bool)
    fresh[1:] = (keys[order][1:] != keys[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    place = np.arange(len(keys))
    out = np.empty(len(keys), np.int64)
    out[order] = place - np.maximum.accumulate(np.where(fresh, place, 0))
    return out


def adaptive_scores(score: Callable[[np.ndarray], np.ndarray], words: Words, keys: np.ndarray) -> np.ndarray:
    """Log10 probability of each text, from the trie's ``score`` of each gram.

    Every word is drawn from the trie or, with a weight that grows along the
    text, from the words read so far. The last word carries the end of the text,
    which only the trie predicts.
    """
    n_texts, n_words = len(words.first) - 1, np.diff(words.first)
    grams, symbols = text_grams(words, 0, n_texts)
    by_symbol = score(grams).astype(float)
    out = np.zeros(n_texts)
    empty = n_words == 0
    out[empty] = by_symbol[(np.cumsum(symbols) - symbols)[empty]]
    if not len(keys):
        return out
    owner = np.repeat(np.arange(n_texts), n_words)
    length = words.end - words.start + 1
    begin = np.cumsum(length) - length + np.cumsum(empty)[owner]
    edges = np.stack([begin, begin + length], 1).ravel()
    by_word = np.add.reduceat(np.append(by_symbol, 0.0), edges)[::2]
    read = np.arange(len(keys)) - np.repeat(words.first[:-1], n_words)
    copies = earlier_copies(keys, owner)
    copies[words.first[1:][~empty] - 1] = 0
    weight = OWN_WEIGHT * read / (read + OWN_DELAY)
    own = copies > 0
    by_word += np.log10(1 - weight)
    by_word[own] = np.logaddexp(by_word[own] * LOG10, np.log(weight[own] * copies[own] / read[own])) / LOG10
    return out + np.bincount(owner, by_word, n_texts)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number runs of texts of about CHUNK_BYTES."""
    chunk = TaskContext.get().partitionId() << 32
    for batch in batches:
        for low, texts in text_chunks(batch.column("text"), CHUNK_BYTES):
            yield batch.slice(low, len(texts)).append_column("chunk", pa.array(np.full(len(texts), chunk)))
            chunk += 1


def _rare_grams(model):
    """List the grams of each chunk whose scores are not in memory."""

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, texts in text_chunks(batch.column("text")):
                grams, symbols = text_grams(split_words(texts), 0, len(texts))
                lost = np.isnan(model.value[0].score(grams))
                chunk, grams = np.repeat(batch.column("chunk").slice(low, len(texts)).to_numpy(), symbols)[lost], grams[lost]
                for one in np.unique(chunk):
                    keys = np.unique(grams[chunk == one])
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), one)), pa.array(keys.view(np.int64))], ["chunk", "key"])

    return rare


def _scorer(model):
    """Score a chunk's texts; words missing from the frequent ones are listed for a join."""

    def score(rows: pa.Table, rare_grams: pa.Table) -> pa.Table:
        common, frequent, counts = model.value
        others = ScoreTable(rare_grams["key"].to_numpy().view(np.uint64), rare_grams["score"].to_numpy())

        def look_up(grams: np.ndarray) -> np.ndarray:
            out = common.score(grams)
            lost = np.isnan(out)
            out[lost] = others.score(grams[lost])
            return out

        texts = pa.concat_arrays(rows["text"].chunks)
        words = split_words(texts)
        keys = hash_words(words)
        owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
        at = np.minimum(np.searchsorted(frequent, keys), max(0, len(frequent) - 1))
        found = frequent[at] == keys if len(frequent) else np.zeros(len(keys), bool)
        logs = np.bincount(owner[found], np.log10(counts[at[found]] + 1.0), len(texts))
        known = np.bincount(owner[found], minlength=len(texts))
        rare = np.concatenate([[0], np.cumsum(np.bincount(owner[~found], minlength=len(texts)))])
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": np.diff(words.first) + 1, "known": known,
            "logs": logs.astype(float), "score": adaptive_scores(look_up, words, keys),
            "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(keys[~found].view(np.int64)))})

    return score


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every document's whole text, learned from the rows not ``held_out``.

    Args:
        docs: Rows with doc_id (unique) and text; other columns are ignored.
        held_out: Marks the rows the model must not learn from; null counts as false.

    Returns:
        doc_id, held_out, n_tokens (words plus one end), n_known (tokens that
        occur in the training rows), train_tokens, base_score (the word-frequency
        model with add-one smoothing), score (the context trie), both log10.
        A null or empty text is one end token. Repeated texts score alike. With
        no training rows the trie is uniform and no token is known.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    counts = count_corpus(rows)
    words = counts.where("NOT gram")
    ends = training.count()
    n_words, n_kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total, kinds = n_words + ends, n_kinds + (ends > 0)
    frequent = _arrays(words.where(F.col("n") >= WORD_SHARE * total))
    grams = score_grams(counts)
    in_memory = F.col("n") > held_above(grams)
    table = grams.where(in_memory).select("key", "score").toArrow()
    common = ScoreTable(table["key"].to_numpy().view(np.uint64), table["score"].to_numpy())
    model = docs.sparkSession.sparkContext.broadcast((common, *frequent))
    chunks = stored(rows.mapInArrow(_number, "doc_id long, text string, held_out boolean, chunk long"), "text-chunks")
    rare_grams = (chunks.mapInArrow(_rare_grams(model), "chunk long, key long")
                  .join(grams.where(~in_memory).select("key", "score"), "key"))
    scored = stored(chunks.groupBy("chunk").cogroup(rare_grams.groupBy("chunk")).applyInArrow(
        _scorer(model), "doc_id long, held_out boolean, n_tokens long, known long, logs double, score double,"
                        " rare array<long>"), "scores")
    rare = (scored.select("doc_id", F.explode("rare").alias("key"))
            .join(words.where(F.col("n") < WORD_SHARE * total), "key")
            .groupBy("doc_id").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs")))
    return (scored.drop("rare").join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.log10(F.lit(ends + 1.0))
         - F.col("n_tokens") * F.log10(F.lit(float(total + kinds + 1)))).alias("base_score"),
        "score"))


def score_by_crc(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, holding out the seventh whose id's checksum leaves the remainder 2."""
    return score_documents(documents(spark, folder), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
