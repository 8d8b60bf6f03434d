"""Byte-pair encoding of long unsplit text by joining the encodings of its halves.

An encoding is right if every two neighbouring tokens are what their joined text
encodes to. Only the pairs around a join can be wrong. So a window around the
join is encoded anew and grows until its first and last token are the ones that
stood there before.
"""

from __future__ import annotations

import json
import re

from tokenizers import Tokenizer

LEAF = 256
RUN = 2048


class TreeEncoder:
    """Encode texts like the tokenizer file says, long runs without white space in halves."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        settings = json.loads(tokenizer_json)
        self.suffix = settings["model"].get("end_of_word_suffix") or ""
        settings["model"]["end_of_word_suffix"] = None
        settings["added_tokens"] = []
        self.inner = Tokenizer.from_str(json.dumps(settings)).model
        special = [t["content"] for t in json.loads(tokenizer_json)["added_tokens"]]
        self.special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.space = re.compile(r"\s")
        self.long_run = re.compile(r"\S{%d}" % RUN)

    def has_long_run(self, text: str) -> bool:
        """Whether a text has ``RUN`` characters in a row without white space.

        Such a run covers one of the text's blocks of half that length, and most blocks show a white space at once.
        """
        half = RUN // 2
        return (any(not self.space.search(text, i, i + half) for i in range(0, len(text) - half + 1, half))
                and self.long_run.search(text) is not None)

    def encode_batch(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        long = {i for i, text in enumerate(texts) if self.has_long_run(text)}
        out = [e.ids for e in self.tokenizer.encode_batch_fast(
            ["" if i in long else t for i, t in enumerate(texts)], add_special_tokens=False)]
        for i in long:
            out[i] = self.encode_long(texts[i])
        return out

    def encode_long(self, text: str) -> list[int]:
        ids = []
        for part in self.special.split(text) if self.special else [text]:
            known = self.tokenizer.token_to_id(part) if self.special and self.special.fullmatch(part) else None
            if known is not None:
                ids.append(known)
                continue
            normal = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
            for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal):
                ids += self.encode_piece(piece)
        return ids

    def tokens(self, piece: str, ends: bool) -> list[tuple[int, str]]:
        """Ids and texts of a piece's tokens; ``ends`` says whether it ends its word."""
        found = (self.tokenizer.model if ends else self.inner).tokenize(piece)
        return [(t.id, t.value) for t in found]

    def plain(self, tokens: list[tuple[int, str]], ends: bool) -> str:
        text = "".join(value for _, value in tokens)
        return text[:len(text) - len(self.suffix)] if ends and self.suffix else text

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of one word or other unsplit piece."""
        parts = [self.tokens(piece[i:i + LEAF], i + LEAF >= len(piece)) for i in range(0, len(piece), LEAF)]
        while len(parts) > 1:
            last = len(parts) - 1
            parts = [self.join(parts[i], parts[i + 1], i + 1 == last) if i < last else parts[i]
                     for i in range(0, len(parts), 2)]
        return [i for i, _ in parts[0]] if parts else []

    def join(self, left: list, right: list, ends: bool) -> list:
        """Join two encodings; ``ends`` says whether the right one ends its word."""
        width = 4
        while True:
            low, high = max(0, len(left) - width), min(len(right), width)
            closes = ends and high == len(right)
            window = left[low:] + right[:high]
            fresh = self.tokens(self.plain(window, closes), closes)
            if (low == 0 or fresh[0] == window[0]) and (high == len(right) or fresh[-1] == window[-1]):
                return left[:low] + fresh + right[high:]
            width *= 2
