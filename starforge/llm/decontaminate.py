"""Finds passages of benchmark items in training texts, edited and paraphrased ones included.

Runs of three words shared by a text and an item are seeds.  Around every seed, however common, the
words of text and item are aligned (Smith-Waterman), which tolerates changed, missing and added
words; the alignment's score alone decides.  Only windows with too few words of the item to reach
the score are spared the alignment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.bytes_of import byte_groups
from starforge.llm.shingles import ngram_hashes, word_hashes

SEED = 3
WORD = np.dtype("<u4")
NO_WORD = np.iinfo(WORD).max


class Items:
    """The words of some benchmark items and an index of their seeds."""

    def __init__(self, rows: list[tuple[int, str]]):
        texts = [t.encode() for _, t in rows]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        pieces = [word_hashes(np.frombuffer(t, np.uint8), np.array([0, len(t)])) for t in texts] if offsets[-1] else []
        usable = [(i, w) for (i, _), (w, _) in zip(rows, pieces) if len(w) >= SEED]
        self.ids = np.array([i for i, _ in usable], np.int64)
        self.words = [(w >> np.uint64(32)).astype(WORD) for _, w in usable]
        self.lengths = np.array([len(w) for _, w in usable], np.int64)
        seeds = [ngram_hashes(w, np.array([len(w)]), SEED)[0] for _, w in usable]
        item = np.repeat(np.arange(len(usable)), [len(s) for s in seeds])
        place = np.concatenate([np.arange(len(s)) for s in seeds]) if seeds else np.zeros(0, np.int64)
        seed = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(seed, kind="stable")
        self.seed, self.item, self.place = seed[order], item[order], place[order]
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[(self.seed & np.uint64((1 << 22) - 1)).astype(np.int64)] = True

    def hits(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position in ``seeds``, position in the index) of all equal seeds."""
        at = np.flatnonzero(self._maybe[(seeds & np.uint64((1 << 22) - 1)).astype(np.int64)])
        first, last = (np.searchsorted(self.seed, seeds[at], side) for side in ("left", "right"))
        n = last - first
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.repeat(at, n), np.repeat(first, n) + within


def windows_with_seeds(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[tuple[int, int, int, bytes]]:
    """(text's id, item, first word, words) of the windows of texts (id, text) that share seeds with an item.

    A window is three item lengths long and starts at the text's word ``first word``; windows overlap so
    that each passage lies whole in one of them.
    """
    for b in batches:
        for lo, hi, data, offsets in byte_groups(b.column(1)):
            words, counts = word_hashes(data, offsets)
            seeds, per_text = ngram_hashes(words, counts, SEED)
            at, posting = items.hits(seeds)
            if not len(at):
                continue
            seeds_before = np.cumsum(per_text) - per_text
            text = np.searchsorted(np.cumsum(per_text), at, "right")
            item = items.item[posting]
            begins = at - seeds_before[text] - items.place[posting]  # where the item's first word would stand
            words = (words >> np.uint64(32)).astype(WORD)
            words_before = np.cumsum(counts) - counts
            doc_ids = b.column(0).slice(lo, hi - lo).to_pylist()
            for t, i, w in np.unique(np.stack([text, item, begins // items.lengths[item]]), axis=1).T.tolist():
                n = int(items.lengths[i])
                first = max(0, w * n - n // 2)
                last = min(int(counts[t]), (w + 2) * n + n // 2)
                yield doc_ids[t], i, first, words[words_before[t] + first:words_before[t] + last].tobytes()


def laid_out(texts: list[np.ndarray], padding: int) -> np.ndarray:
    """One row of words for each text, filled up with ``padding``."""
    rows = np.full((len(texts), max(map(len, texts))), padding, WORD)
    for row, words in zip(rows, texts):
        row[:len(words)] = words
    return rows


def common_words(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """How many words each row of ``items`` has in common with the same row of ``windows``, in any order.
    No alignment scores more."""
    def counted(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        of = np.arange(len(rows), dtype=np.uint64)[:, None] << np.uint64(32)
        return np.unique(of | rows, return_counts=True)

    (a, times), (b, others) = counted(items), counted(windows)
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return np.bincount((a >> np.uint64(32)).astype(np.int64), np.where(b[at] == a, np.minimum(times, others[at]), 0), len(items))


def align(items: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``items`` with the same row of ``windows``: (score, last word's place).

    A common word gives 1; a changed, missing or added one costs a half.  Rows are padded: those of
    ``items`` with NO_WORD, those of ``windows`` with 0.
    """
    cost = np.float32(0.5)
    slope = np.arange(windows.shape[1] + 1, dtype=np.float32) * cost
    row = np.zeros((len(windows), windows.shape[1] + 1), np.float32)
    best, end = np.zeros(len(windows), np.float32), np.zeros(len(windows), np.int64)
    for word in items.T:
        step = np.maximum(row - cost, 0)
        step[:, 1:] = np.maximum(step[:, 1:], row[:, :-1] + np.where(windows == word[:, None], np.float32(1), -cost))
        # words added to the text: the best earlier place less its distance
        row = np.maximum.accumulate(step + slope, axis=1) - slope
        place = row.argmax(1)
        top = row[np.arange(len(row)), place]
        end = np.where(top > best, place - 1, end)
        best = np.maximum(best, top)
    return best, end


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, least: float = 0.4, min_words: int = 6, block_bytes: int = 16_000_000,
    text_col: str = "text", id_col: str = "doc_id", item_col: str = "item_id",
) -> DataFrame:
    """``doc_id, item_id, score, last_word`` of the items that stand in texts of ``docs``.

    ``score`` is the best alignment's score over the item's number of words: 1 for a whole exact copy.  Rows need
    ``least`` and an alignment worth ``min_words`` common words.  ``last_word`` is the place in the text where the
    passage ends, words from 0.

    Null and empty texts match nothing; items of fewer than three words are too short to tell and are not searched;
    of items with equal text the smallest id is reported.  The benchmark goes to the tasks in blocks of about
    ``block_bytes``, with one pass over ``docs`` for each.
    """
    items = benchmark.where(F.col("text").isNotNull() & F.col(item_col).isNotNull()).groupBy(F.lower("text").alias("text")).agg(
        F.min(F.col(item_col).cast("long")).alias("item_id"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // block_bytes
    texts = docs.select(F.col(id_col).cast("long"), F.lower(text_col)).where(F.col(id_col).isNotNull())
    found = None
    for number in range(passes):
        block = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).orderBy("item_id").collect()
        part = _leaks_of(texts, Items([(r["item_id"], r["text"]) for r in block]), least, min_words)
        found = part if found is None else found.unionByName(part)
    return found


def _leaks_of(texts: DataFrame, items: Items, least: float, min_words: int, cells: int = 2_000_000) -> DataFrame:
    def scored(places: dict[tuple[int, bytes], list[tuple[int, int]]]) -> Iterator[pa.RecordBatch]:
        windows = sorted(places, key=lambda w: items.lengths[w[0]])
        while windows:
            # of similar length, the longest first
            some = windows[-max(1, cells // (3 * int(items.lengths[windows[-1][0]]))):]
            del windows[-len(some):]
            length = items.lengths[[i for i, _ in some]]
            needed = np.maximum(least * length, np.minimum(min_words, length))
            wanted, words = laid_out([items.words[i] for i, _ in some], NO_WORD), laid_out([np.frombuffer(w, WORD) for _, w in some], 0)
            able = np.flatnonzero(common_words(wanted, words) >= needed)
            best, end = align(wanted[able], words[able])
            rows = [(doc_id, items.ids[some[k][0]], score / length[k], first + last)
                    for k, score, last in zip(able.tolist(), best.tolist(), end.tolist()) if score >= needed[k]
                    for doc_id, first in places[some[k]]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64(), pa.int64()))],
                                                 ["doc_id", "item_id", "score", "last_word"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, held = defaultdict(list), 0  # equal windows are aligned once
        for doc_id, item, first, words in windows_with_seeds(batches, items):
            places[item, words].append((doc_id, first))
            held += len(words) + 200
            if held > 64_000_000:
                yield from scored(places)
                places, held = defaultdict(list), 0
        yield from scored(places)

    best = F.max(F.struct("score", (-F.col("last_word")).alias("before")))
    return texts.mapInArrow(search, "doc_id long, item_id long, score double, last_word long").groupBy("doc_id", "item_id").agg(
        best.alias("best")).select("doc_id", "item_id", "best.score", (-F.col("best.before")).alias("last_word"))
