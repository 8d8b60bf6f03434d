"""Encode whole documents to token ids and back."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from fareflow.llm.storage import documents
from fareflow.llm.tree_bpe import TreeEncoder
from fareflow.llm.words import text_chunks

VOCABULARY = "word_bpe_49k.json"
# Texts are encoded about this many bytes at a time; a longer text counts alone.
TEXT_BYTES = 256 << 10
_encoders: dict[str, TreeEncoder] = {}


def _encoder(tokenizer_json: str) -> TreeEncoder:
    """One encoder per Python worker and vocabulary. It keeps to one thread, since Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hashlib.sha256(tokenizer_json.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = TreeEncoder(tokenizer_json)
    return _encoders[key]


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's JSON; ``path`` defaults to the word vocabulary in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def _encoded(batch: pa.RecordBatch, encoder: TreeEncoder) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list[str]]]:
    """A batch in small parts: the part, the bounds of each text's ids, all ids, and the decoded texts."""
    for low, texts in text_chunks(batch.column("text"), TEXT_BYTES):
        ids = encoder.encode_batch([t or "" for t in texts.to_pylist()])
        bounds = np.cumsum([0, *map(len, ids)])
        flat = np.fromiter((i for own in ids for i in own), np.int32, bounds[-1])
        yield batch.slice(low, len(texts)), bounds, flat, encoder.tokenizer.decode_batch(ids, skip_special_tokens=False)


def encode_texts(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add ``ids`` and ``decoded``, the text the ids stand for, to every row with a text.

    Null and empty texts have no ids and decode to an empty text. Columns of
    these names in ``rows`` are replaced.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for part, bounds, flat, decoded in _encoded(batch, encoder):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
                     pa.array(decoded, pa.string())], [*part.schema.names, "ids", "decoded"])

    kept = rows.drop("ids", "decoded")
    return kept.mapInArrow(encode, StructType([
        *kept.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))


def token_digests(rows: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and decode every text, and keep only what proves the result.

    Returns doc_id, n_tokens, and SHA-256 digests of the ids (little-endian, 32
    bits each) and of the decoded text in UTF-8. Ids and texts never leave the task.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            # Copies within a batch are encoded once.
            texts = batch.column("text").fill_null("").dictionary_encode()
            sizes, ids_digests, text_digests = [], [], []
            for _, bounds, flat, decoded in _encoded(pa.record_batch([texts.dictionary], ["text"]), encoder):
                flat = flat.astype("<u4")
                sizes += np.diff(bounds).tolist()
                ids_digests += [hashlib.sha256(flat[a:b]).hexdigest() for a, b in zip(bounds, bounds[1:])]
                text_digests += [hashlib.sha256(t.encode()).hexdigest() for t in decoded]
            found = (pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(c.take(texts.indices) for c in found)],
                                             ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return rows.select("doc_id", "text").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and the text."""
    return token_digests(documents(spark, folder), read_tokenizer())
