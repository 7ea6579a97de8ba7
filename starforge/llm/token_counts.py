"""Counts byte-pair tokens without producing them.

A word starts as one symbol per byte.  The adjacent pair with the lowest merge rank is
merged again and again; a heap finds it and a linked list of the symbols keeps the
neighbours.  Every merge removes one symbol, so the count is the number of bytes less
the number of merges.  Counts of words are remembered for as long as they repeat.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.word_ids import entry_size, remembered

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNK = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+").findall


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes for themselves, the others from U+0100 on in order."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


@cache
def word_pattern() -> re.Pattern:
    """Splits text as byte-level tokenizers do before merging: English contractions, runs
    of letters, of digits and of other signs with a space before them, and white space."""
    def ranges(kind: str) -> str:
        member = [unicodedata.category(chr(c))[0] == kind for c in range(0x110000)] + [False]
        edges = [c for c in range(0x110001) if member[c] != (c > 0 and member[c - 1])]
        return "".join(f"\\U{a:08x}-\\U{b - 1:08x}" for a, b in zip(edges[::2], edges[1::2]))

    letter, digit = ranges("L"), ranges("N")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{SPACE}{letter}{digit}]+"
                      f"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class TokenCounter:
    """Counts the tokens of a byte-level BPE tokenizer file (``tokenizers`` JSON)."""

    def __init__(self, path: str, most_held: int = 1 << 27):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or not split.get("use_regex", True) or spec.get("normalizer")):
            raise ValueError(f"{path}: only byte-level BPE without a normalizer can be counted")
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self._ranks = {tuple(p): rank for rank, p in enumerate(pairs)}
        special = [re.escape(t["content"]) for t in spec.get("added_tokens", ())]
        self._special = re.compile("|".join(sorted(special, key=len, reverse=True))) if special else None
        self._symbols, self._pattern = byte_symbols(), word_pattern()
        self._known: dict[str, int] = {}
        self._held, self._most_held = 0, most_held

    def merged(self, word: str) -> int:
        """Tokens of one word: its bytes less the merges."""
        symbols = list(word.encode().decode("latin-1").translate(self._symbols))
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank = self._ranks.get
        heap = [(r, i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (r := rank(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, (a, b) = heapq.heappop(heap)
            k = after[i]
            if symbols[i] != a or k >= n or symbols[k] != b:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[k] = a + b, None
            left -= 1
            after[i] = right = after[k]
            if right < n:
                before[right] = i
                if (r := rank(pair := (a + b, symbols[right]))) is not None:
                    heapq.heappush(heap, (r, i, pair))
            if (p := before[i]) >= 0 and (r := rank(pair := (symbols[p], a + b))) is not None:
                heapq.heappush(heap, (r, p, pair))
        return left

    def _learned(self, chunk: str) -> int:
        n = self._known[chunk] = sum(map(self.merged, self._pattern.findall(chunk)))
        self._held += entry_size(chunk, n)
        return n

    def count(self, text: str) -> int:
        """Tokens of ``text``; strings of special tokens in it count as one each."""
        parts = self._special.split(text) if self._special else [text]
        if self._held > self._most_held:
            self._known, self._held = remembered(self._known, self._most_held // 2)
        n = len(parts) - 1
        for part in parts:
            # a word and the white space before it: tokens never reach into the next one
            chunks = CHUNK(part)
            counts = list(map(self._known.get, chunks))
            if None in counts:
                counts = [self._learned(c) if k is None else k for c, k in zip(chunks, counts)]
            n += sum(counts)
        return n


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of every row of ``docs``.

    Null counts as empty: no bytes, no tokens.  ``over_limit`` holds where n_tokens > ``limit``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _counters:
            _counters[tokenizer] = TokenCounter(tokenizer)
        counter = _counters[tokenizer].count
        for b in batches:
            counts = pa.array([counter(t.as_py() or "") for t in b.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), counts], ["doc_id", "n_bytes", "n_tokens"])

    size = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))).cast("long")
    counted = docs.select(F.col(id_col).cast("long"), F.col(text_col), size).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
