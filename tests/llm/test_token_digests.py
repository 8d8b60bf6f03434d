"""Digests of ids and decoded texts against the tokenizers library."""

import hashlib
import os

import numpy as np
from tokenizers import Tokenizer

from fareflow.llm.token_ids import VOCABULARY, read_tokenizer, token_digests
from fareflow.llm.tree_bpe import RUN, TreeEncoder


def test_digests_equal_the_library(spark):
    texts = ["Hello  world", "", None, "ÄÖ 日本\n\tx", "a" * 9000, "word " * 80_000, "Hello  world", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    plain.no_padding()
    plain.no_truncation()
    got = {r.doc_id: tuple(r)[1:] for r in token_digests(rows, read_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = plain.encode(text or "", add_special_tokens=False).ids
        whole = plain.decode(ids, skip_special_tokens=False)
        assert got[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(whole.encode()).hexdigest())
    assert token_digests(rows.limit(0), read_tokenizer()).count() == 0


def test_long_runs_are_found_wherever_they_start():
    encoder = TreeEncoder(read_tokenizer())
    for start in (0, 1, RUN // 2 - 1, RUN // 2, RUN + 7):
        for length in (RUN - 1, RUN):
            text = ("ab " * RUN)[:start] + " " + "x" * length + " end"
            assert encoder.has_long_run(text) == (length == RUN)
