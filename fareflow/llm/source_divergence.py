"""Compare the vocabularies of text sources, language by language.

Every pair of sources is compared over all kept terms. The vocabulary is
reordered so that terms with equal frequencies stand together. Each source then
is a short column of runs, and a pair is compared run by run instead of term by
term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareflow.llm.storage import documents, stored

MIN_DOCS = 30
SMOOTHING = 5
UNIT = 1_000_000_000
TOP_TERMS = 50
# Entries a task holds at once: counted terms, and (source, term) cells of a vocabulary block.
COUNTED_TERMS = 400_000
BLOCK_CELLS = 200_000
# Columns that decide the order of the vocabulary; later ones would hardly lengthen any run.
SORT_COLUMNS = 16
WINDOW_BYTES = 1 << 20

LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_windows(text: bytes) -> Iterator[list[bytes]]:
    """Lower-cased terms of a text, in windows that end between terms. A term is a run of letters and non-ASCII characters."""
    at = 0
    while at < len(text):
        end = at + WINDOW_BYTES
        piece = text[at:end].translate(LETTERS)
        while end < len(text) and piece[-1] != 32:
            piece += text[end:end + WINDOW_BYTES].translate(LETTERS)
            cut = piece.find(b" ", end - at)
            end = end + WINDOW_BYTES if cut < 0 else at + cut + 1
            piece = piece[:end - at]
        yield piece.split()
        at = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the terms of a partition by language and source, and the documents that hold them."""
    counts, spread = defaultdict(Counter), defaultdict(Counter)

    def flush():
        for (lang, source), words in counts.items():
            docs = spread[lang, source]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(lang, len(words)), pa.repeat(source, len(words)),
                 pa.array(words.keys(), pa.binary()).view(pa.string()),
                 pa.array(words.values(), pa.int64()), pa.array([docs[w] for w in words], pa.int64())],
                ["lang", "source", "term", "n", "docs"])
        counts.clear()
        spread.clear()

    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), texts):
            found = set()
            for words in term_windows(text.as_py()):
                counts[lang, source].update(words)
                found.update(words)
            spread[lang, source].update(found)
        if sum(map(len, counts.values())) > COUNTED_TERMS:
            yield from flush()
    yield from flush()


def runs(column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts, and its value."""
    start = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
    return start, column[start]


def run_distance(a: tuple, b: tuple, n: int) -> int:
    """Sum of absolute differences of two run-length columns of n rows."""
    start = np.union1d(a[0], b[0])
    values = [side[1][np.searchsorted(side[0], start, "right") - 1] for side in (a, b)]
    return int((np.abs(values[0] - values[1]) * np.diff(start, append=n)).sum())


def _compare(key: tuple, cells: pa.Table) -> pa.Table:
    """Distances of all pairs of sources over one block of the vocabulary.

    ``cells`` has a row without a term per source, with the share of a term that the source lacks.
    """
    absent = cells.filter(pc.is_null(cells["term"]))
    sources = absent["source"].combine_chunks()
    order = np.array(pc.sort_indices(sources))
    sources, missing = sources.take(order), absent["share"].to_numpy()[order]
    cells = cells.filter(pc.is_valid(cells["term"]))
    terms = cells["term"].combine_chunks().dictionary_encode()
    place, n = terms.indices.to_numpy(), len(terms.dictionary)
    owner, share = pc.index_in(cells["source"], sources).to_numpy(), cells["share"].to_numpy()
    by_owner = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[by_owner], np.arange(len(sources) + 1))

    def column(s: int) -> np.ndarray:
        own = by_owner[bounds[s]:bounds[s + 1]]
        out = np.full(n, missing[s], np.int64)
        out[place[own]] = share[own]
        return out

    # Columns with the fewest distinct values come first, so that runs stay long in most columns.
    distinct = [len(np.unique(share[by_owner[a:b]])) for a, b in zip(bounds, bounds[1:])]
    leading = [column(s) for s in np.argsort(distinct, kind="stable")[:SORT_COLUMNS]]
    order = np.lexsort(leading[::-1])
    packed = [runs(column(s)[order]) for s in range(len(sources))]
    pairs = [(a, b, run_distance(packed[a], packed[b], n)) for a in range(len(sources)) for b in range(a)]
    a, b, value = (np.array(x, np.int64) for x in (zip(*pairs) if pairs else ([], [], [])))
    return pa.table({"lang": pa.repeat(key[0].as_py(), len(a)), "source": sources.take(a), "item": sources.take(b), "value": value})


def share(count: str, total: str) -> str:
    """The smoothed share of a term in units of 1e-9, exact in whole numbers, as SQL."""
    return (f"1 + (CAST({count} + {SMOOTHING} AS DECIMAL(20, 0)) * {UNIT}) div CAST({total} + {SMOOTHING} * vocabulary AS DECIMAL(20, 0))")


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Report how the word use of each source differs from the other sources and from its language.

    Args:
        docs: Rows with text, lang and source; nulls count as ''. Other columns are ignored, repeated rows count.
        min_docs: A language keeps the terms that occur in this many of its documents.

    Returns:
        lang, source, part, item, value, rank. In part ``pair``, item is another
        source of the language and value the sum of absolute differences of all
        terms' smoothed shares, in units of 1e-9. In part ``term``, item is a term
        that the source uses more than its language and value the excess; only
        the first ``top_terms`` are returned. Ranks start at 1, largest value
        first, ties by item. Sources without words are compared too. A language
        without kept terms has distance 0 throughout. An empty table gives no rows.
    """
    named = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(named.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
                    .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("all_n"), F.sum("docs").alias("docs"))
                   .where(F.col("docs") >= min_docs).drop("docs"), "vocabulary")
    kept = stored(counts.drop("docs").join(terms, ["lang", "term"]), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count("*").alias("cells"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("all_n").alias("all_total"))
    cells = totals.groupBy("lang").agg(F.ceil(F.sum("cells") / BLOCK_CELLS).alias("blocks"))
    groups = stored(named.select("lang", "source").distinct().join(totals.drop("cells"), ["lang", "source"], "left")
                    .join(langs, "lang", "left").join(cells, "lang", "left").fillna(0, ["total"]), "sources")

    shares = kept.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "term", f"{share('n', 'total')} AS share", f"{share('all_n', 'all_total')} AS usual",
        "pmod(xxhash64(term), blocks) AS block")
    absent = groups.where("vocabulary > 0").selectExpr(
        "lang", "source", "CAST(NULL AS STRING) AS term", f"{share('0', 'total')} AS share",
        "explode(sequence(0L, blocks - 1)) AS block")
    found = (shares.drop("usual").unionByName(absent).groupBy("lang", "block")
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = found.union(found.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source <> item")
             .join(both, ["lang", "source", "item"], "left").fillna(0, ["value"]))
    excess = shares.where("share > usual").selectExpr("lang", "source", "term AS item", "share - usual AS value")

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(*columns)
            .union(excess.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top_terms).select(*columns)))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the sources of all documents."""
    return source_divergence(documents(spark, folder))
