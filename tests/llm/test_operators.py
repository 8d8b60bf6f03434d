"""Every operator on small rows made up for the test, odd ones included, and on empty tables."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareflow.llm import scoring
from fareflow.llm.byte_shards import shard_by_bytes
from fareflow.llm.kd_search import largest_products
from fareflow.llm.learned_partitions import nearest
from fareflow.llm.near_duplicates import near_duplicates, one_per_group
from fareflow.llm.quality_classifier import fit_quality, score_quality
from fareflow.llm.quotations import link_quotations
from fareflow.llm.scoring import score_documents
from fareflow.llm.source_mix import mix_sources, mixed_documents
from fareflow.llm.token_ids import encode_texts, read_tokenizer
from fareflow.llm.tree_bpe import TreeEncoder
from fareflow.llm.vectors import finite_vectors
from fareflow.llm.web_archive import assemble_captures, read_archives, write_archives
from fareflow.session import scratch_path

DOCS = "doc_id long, text string, source string, score string"
WORDS = [f"w{i}" for i in range(100)]


@pytest.fixture(scope="module")
def docs(spark):
    near = " ".join(WORDS[:-1] + ["other"])
    rows = [(1, " ".join(WORDS)), (2, near), (3, " ".join(WORDS).upper()), (4, "short text"), (5, ""), (6, None),
            (7, " ".join(reversed(WORDS))), (None, "no id"), (8, "x" * 50_000), (4, "short text")]
    return spark.createDataFrame([(i, t, "ab"[n % 2] if n else None, "own") for n, (i, t) in enumerate(rows)], DOCS)


def test_near_copies_share_a_component(docs):
    found = {r.doc_id: (r.component_id, r.kept, r.n_shingles) for r in near_duplicates(docs).collect()}
    assert found[1] == (1, True, 96) and found[2] == (1, False, 96) and found[3] == (1, False, 96)
    assert found[7] == (7, True, 96) and found[4] == (4, True, 1) and found[5] == found[5][:0] + (5, True, 0)
    left = one_per_group(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 5, 6, 7, 8]


def test_near_copies_count_from_four_fifths(spark):
    # The last 10 of 100 words differ: 86 of 106 shingles are common, 81%.
    rows = spark.createDataFrame([(1, " ".join(WORDS)), (2, " ".join(WORDS[:90] + [f"v{i}" for i in range(10)]))], "doc_id long, text string")
    assert [r.doc_id for r in one_per_group(rows).collect()] == [1]
    assert one_per_group(rows, 85).count() == 2


def test_shards_are_contiguous_and_even(spark):
    rows = spark.range(1000).select("id", (F.col("id") % 7 + 1).alias("size"))
    out = shard_by_bytes(rows, 5, "size", ["id"]).toPandas()
    sizes = out.groupby("shard")["size"].sum()
    assert len(out) == 1000 and sizes.max() - sizes.min() <= 14
    assert all(sorted(s) == list(range(len(s))) for _, s in out.groupby("shard")["slot"])


def test_mix_reaches_targets(spark, docs):
    rows = spark.range(3000).select("id", F.expr("CASE WHEN id % 10 < 7 THEN 'a' WHEN id % 10 < 9 THEN 'b' END").alias("source"),
                                    (F.col("id") % 5).alias("size"))
    out = mix_sources(rows, "size", ["id"]).toPandas()
    assert (out.taken <= 3 * out["size"]).all()
    for _, own in out.fillna({"source": "none"}).groupby("source"):
        assert own.taken.sum() == pytest.approx(own.target.iloc[0], rel=0.02)
    assert mixed_documents(docs).columns == docs.columns


def test_quality_learns_symbols(spark):
    good = [(i, f"calm words about topic {i} and more") for i in range(60)]
    bad = [(i + 100, f"calm### words%%% about{i}$$$ topic***") for i in range(60)]
    rows = spark.createDataFrame(good + bad + [(500, None), (501, "")], "doc_id long, text string")
    labels = rows.where("doc_id < 500").select("doc_id", (F.col("doc_id") < 100).cast("int").alias("quality"))
    scores = {r.doc_id: r.score for r in score_quality(rows, fit_quality(rows, labels)).collect()}
    assert min(scores[i] for i in range(60)) > max(scores[i] for i in range(100, 160))
    assert scores[500] == scores[501]


def test_halves_join_to_the_same_tokens():
    encoder = TreeEncoder(read_tokenizer())
    rng = np.random.default_rng(3)
    texts = ["".join(rng.choice(list(letters), 5000)) for letters in ("ab", "theandi", "aé漢ñ", "!#$", "a")]
    assert encoder.encode_batch(texts) == [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_tokens_of_odd_texts(docs):
    out = {r.doc_id: r for r in encode_texts(docs, read_tokenizer()).collect()}
    assert out[5].ids == out[6].ids == [] and out[6].decoded == "" and out[4].score == "own" and len(out[4].ids) == 2


@pytest.mark.parametrize("search", [largest_products, nearest])
def test_vector_search_matches_brute_force(spark, search):
    rng = np.random.default_rng(5)
    points = rng.integers(-9, 9, (300, 8)).astype(float)
    points[50:150] = points[50]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, [float("nan")] * 8), (902, [1.0, 2.0])]
    vectors = finite_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    # All parts are searched, so the approximate search is exact too.
    more = {"probes": 16} if search is nearest else {}
    out = search(vectors, F.col("vec_id") % 50 == 0, 5, **more).toPandas().sort_values(["query_id", "rank"])
    for query in range(0, 300, 50):
        scores = points @ points[query]
        wanted = [int(i) for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        assert out[out.query_id == query].vec_id.tolist() == wanted


def test_archive_round_trip(spark):
    pages = spark.createDataFrame([(3, "http://a/ b", "<p>é WARC/1.0\r\n\r\n</p>"), (2, "http://b", "<p>é WARC/1.0\r\n\r\n</p>"),
                                   (4, None, None), (None, "http://c", "x")], "page_id long, url string, html string")
    path = scratch_path(spark, "archive-test")
    write_archives(pages, path)
    out = {r.page_id: r.capture for r in assemble_captures(read_archives(spark, path)).collect()}
    assert len(out) == 4 and out[2].type == "response" and out[3].type == "revisit" and out[3].refers_to == out[2].record_id
    assert bytes(out[2].payload).decode() == "<p>é WARC/1.0\r\n\r\n</p>" and out[3].payload_digest == out[2].payload_digest
    assert out[4].payload_bytes == 0


def test_rare_contexts_keep_their_probability(spark, monkeypatch):
    # The same texts score alike whether grams are held in memory or joined.
    rows = spark.createDataFrame([(i, f"common words {WORDS[i]} zebra" if i % 3 else "quartz vow") for i in range(60)], "doc_id long, text string")
    found = []
    for held in (1_000_000, 20, 0):
        monkeypatch.setattr(scoring, "HELD_GRAMS", held)
        found.append([r.score for r in score_documents(rows, F.col("doc_id") > 50).orderBy("doc_id").collect()])
    assert found[1] == pytest.approx(found[0]) and found[2] == pytest.approx(found[0])


def test_quotes_link_replies(spark):
    # Mail made up for the test.
    mail = [(1, "Shall we meet?"), (2, "Yes.\n> Shall we  meet?"), (3, "Where?\n> Yes.\n> > shall we meet?"), (4, None), (5, "> unknown")]
    out = {r.message_id: r for r in link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()}
    assert [(out[i].conversation_id, out[i].depth) for i in range(1, 6)] == [(1, 0), (1, 1), (1, 2), (4, 0), (5, 0)]
    assert out[3].text == "Where?" and out[3].reply_to == 2


def test_trimmed_and_deeper_quotes_link_replies(spark):
    # Mail made up for the test: 3 quotes one paragraph of 1; 4 answers a message that is not there, which quoted 3.
    mail = [(1, "Thanks.\n\nThe boat leaves\nat nine.\n\nBring a coat."), (2, "Thanks."), (3, "From where?\n> The boat leaves at nine."),
            (4, "Good.\n> From the old pier.\n> > From where?\n> > > The boat leaves at nine."), (5, "I will.\n> Thanks.\n>\n> Bring a coat.")]
    out = link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.reply_to) for r in out) == [(1, 1, None), (2, 2, None), (3, 1, 1), (4, 1, 3), (5, 1, 1)]


def test_long_chains_of_replies_keep_their_order(spark):
    # Mail made up for the test: each message quotes the one before it, in two threads of unlike length.
    mail = [(100 * t + i, f"note {t} {i}" + (f"\n> note {t} {i - 1}" if i else "")) for t, n in ((1, 37), (2, 3)) for i in range(n)]
    out = link_quotations(spark.createDataFrame(mail, "message_id long, text string")).collect()
    assert sorted((r.message_id, r.conversation_id, r.depth) for r in out) == [(m, m // 100 * 100, m % 100) for m, _ in mail]


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = finite_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    for out in (near_duplicates(none), score_documents(none, F.lit(False)), mixed_documents(none),
                score_quality(none, fit_quality(none, labels)), largest_products(vectors, F.lit(True), 3), nearest(vectors, F.lit(True), 3)):
        assert out.count() == 0
