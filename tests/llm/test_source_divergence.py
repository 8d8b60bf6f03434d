"""Source comparison against a plain count of every term."""

import re
from collections import Counter, defaultdict

import numpy as np

from fareflow.llm.source_divergence import run_distance, runs, source_divergence, term_windows

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_report(docs, min_docs, top):
    """The report by its definition; docs are (text, lang, source)."""
    counts, spread, total = defaultdict(Counter), defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        lang, source, words = lang or "", source or "", terms(text)
        counts[lang, source].update(words)
        total[lang].update(words)
        spread[lang].update(set(words))
    kept = {lang: [t for t, n in c.items() if n >= min_docs] for lang, c in spread.items()}
    kept |= {lang: [] for lang, _ in counts if lang not in kept}

    def shares(lang, c):
        n, v = sum(c[t] for t in kept[lang]), len(kept[lang])
        return {t: 1 + 10**9 * (c[t] + 5) // (n + 5 * v) for t in kept[lang]}

    out = set()
    for (lang, source), own in counts.items():
        p, q = shares(lang, own), shares(lang, total[lang])
        pairs = [(sum(abs(p[t] - r[t]) for t in p), other) for (l, other), c in counts.items()
                 if l == lang and other != source for r in [shares(lang, c)]]
        excess = [(p[t] - q[t], t) for t in p if own[t] and p[t] > q[t]]
        for part, found, limit in (("pair", pairs, None), ("term", excess, top)):
            found.sort(key=lambda x: (-x[0], x[1].encode()))
            out |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(found[:limit])}
    return out


def made_up_docs():
    draw = np.random.default_rng(3)
    words = ["Apfel", "straße", "don't", "x1y", "日本", "éa", "b", "a", "zz", "Z"] + [f"w{chr(97 + i)}" for i in range(20)]
    docs = [(" ".join(draw.choice(words, 12)), "de" if i % 3 else "en", f"s{i % 4}") for i in range(60)]
    return docs + docs[:5] + [(None, "de", None), ("", None, "s0"), ("123 !", "fr", "s1"), ("one two", "fr", "s2"), ("a " * 2000, "en", "big")]


def test_report_equals_plain_count(spark):
    docs = made_up_docs()
    rows = spark.createDataFrame([(*d, 1, 2) for d in docs], "text string, lang string, source string, term int, n int")
    for min_docs, top in ((3, 4), (20, 50), (1000, 5)):
        found = source_divergence(rows, min_docs, top)
        assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
        got = [tuple(r) for r in found.collect()]
        assert len(got) == len(set(got)) and set(got) == plain_report(docs, min_docs, top)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_long_text_splits_between_terms():
    text = ("Ab1" + "x" * 3_000_000 + " c" * 700_000 + "É").encode()
    found = [w for window in term_windows(text) for w in window]
    assert found == [b"ab", b"x" * 3_000_000, *[b"c"] * 699_999, "cÉ".encode()]


def test_runs_give_the_distance_of_their_columns():
    draw = np.random.default_rng(1)
    for n in (1, 2, 50):
        a, b = draw.integers(0, 3, (2, n))
        assert run_distance(runs(a), runs(b), n) == np.abs(a - b).sum()
