"""Rebuild conversations from messages that quote each other.

Lines that start with ">" are quoted, one level per sign. A message answers the
earlier one whose own words it quotes, whole or in part, on the nearest level that has
words of a known message. Quotes are then dropped and messages ordered by their place in
the chain of replies.
"""

from __future__ import annotations

from collections.abc import Iterator

import hashlib
import pyarrow as pa
import re
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.storage import stored

MARKS = re.compile(r"(?:[ \t]?>)+")
PARAGRAPH = re.compile(r"\n\s*\n")


def quote_levels(text: str) -> list[str]:
    """The text of each quote level, own words first, without marks."""
    levels: list[list[str]] = [[]]
    for line in text.splitlines():
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        levels += [[] for _ in range(level + 1 - len(levels))]
        levels[level].append(line[marks.end():].removeprefix(" ") if marks else line)
    return ["\n".join(lines).strip() for lines in levels]


def _plain(text: str) -> str:
    return " ".join(text.lower().split())


def _key(*parts: str) -> int:
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(), digest_size=8).digest(), "little", signed=True)


def passage_keys(text: str, quoted: str) -> list[int]:
    """Keys of a text, its paragraphs and its lines, each alone and with all that the text quotes."""
    passages = {_plain(p) for p in [text, *PARAGRAPH.split(text), *text.splitlines()]} - {""}
    below = _plain(quoted)
    return sorted({_key(p) for p in passages} | {_key(p, below) for p in passages})


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        levels = [quote_levels(t or "") for t in batch.column("text").to_pylist()]
        keys = [[passage_keys(*pair) for pair in zip(own, own[1:] + [""])] for own in levels]
        yield pa.RecordBatch.from_arrays(
            [batch.column("message_id"), pa.array([own[0] for own in levels], pa.string()), pa.array(keys, pa.list_(pa.list_(pa.int64())))],
            ["message_id", "text", "levels"])


def link_quotations(messages: DataFrame) -> DataFrame:
    """Order messages into conversations by what they quote.

    Args:
        messages: message_id (unique, growing with time) and text.

    Returns:
        conversation_id (the first message's id), depth (replies before it),
        message_id, reply_to and text without quotes, one row per message.
        One quoted paragraph or line suffices. Of a level's passages, the one that
        the fewest messages hold decides, and the first of these is the original.
        If the nearest quote is of no known message, the next deeper one counts.
        Messages that quote nothing known start a conversation, as do null and empty ones.
    """
    parsed = stored(messages.select("message_id", "text").mapInArrow(
        _parse, "message_id long, text string, levels array<array<long>>"), "messages")
    passages = parsed.select("message_id", F.posexplode("levels").alias("level", "keys")).select(
        "message_id", "level", F.explode("keys").alias("key"))
    originals = stored(passages.where("level = 0").groupBy("key").agg(
        F.min("message_id").alias("original"), F.count("*").alias("holders")), "originals")
    replies = (passages.where("level > 0").join(originals, "key").where("original < message_id")
               .groupBy("message_id").agg(F.min(F.struct("level", "holders", "original")).alias("nearest"))
               .select("message_id", F.col("nearest.original").alias("reply_to")))
    rising = stored(replies.select("message_id", "reply_to", F.col("reply_to").alias("top"), F.lit(1).cast("long").alias("depth")), "replies")
    settled = rising.limit(0)
    # Each round doubles the reach of replies that have not met their conversation's first message; the others rest.
    while not rising.isEmpty():
        above = settled.union(rising).select(F.col("message_id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        risen = stored(rising.join(above, "top").select(
            "message_id", "reply_to", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth")), "risen")
        settled = settled.union(stored(rising.join(risen, "message_id", "left_anti"), "settled"))
        rising = risen
    return parsed.select("message_id", "text").join(settled, "message_id", "left").select(
        F.coalesce("top", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth"),
        "message_id", "reply_to", "text")
