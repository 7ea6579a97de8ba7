"""Groups spelling variants: words one edit apart, led by the most frequent.

Two words one edit apart agree in their first or in their second half, counted by the shorter
word.  In the other half their letters, taken as a set with a place for each repetition,
differ in at most two places.  PartEnum finds such sets exactly: the places are dealt into a few
parts, of which at most two can differ, so the sets agree in one choice of the remaining
parts at least.  Every such choice, with the half that must be equal, is a key for an equi-join,
and the edit distance decides.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from itertools import combinations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import stored

LETTERS = bytes(c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in bytes(range(256)).lower())
"""Latin-1 letters with A-Z in lower case; all else is a space."""
PARTS = 4
"""Parts that the letters of a half are dealt into; two of them may differ."""
CHOICES = list(combinations(range(PARTS), PARTS - 2))


def words_of(text: str) -> list[str]:
    """The runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in order, with A-Z in lower case."""
    return text.encode("latin-1", "replace").translate(LETTERS).decode("latin-1").split(" ")


def count_words(docs: DataFrame, text_col: str = "text", least_letters: int = 5) -> DataFrame:
    """``word, n``: how often each word of ``least_letters`` or more occurs in ``docs``; null texts have none."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, read = Counter(), 0

        def batch() -> pa.RecordBatch:
            kept = [w for w in counts if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays([pa.array(kept, pa.string()), pa.array([counts[w] for w in kept], pa.int64())], ["word", "n"])

        for b in batches:
            for text in b.column(0):
                text = text.as_py() or ""
                counts.update(words_of(text))
                read += len(text)
                # pass counts on before the words held grow large, be they many or long
                if len(counts) > 1 << 19 or read > 1 << 28:
                    yield batch()
                    counts, read = Counter(), 0
        yield batch()

    return docs.select(text_col).mapInArrow(partial, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@lru_cache(1 << 16)
def _place(letter: str, repetition: int) -> tuple[int, int]:
    """The part of a letter's n-th repetition and its share of the part's checksum."""
    code = int.from_bytes(blake2b(f"{letter}{repetition}".encode(), digest_size=8).digest(), "little")
    return code % PARTS, code >> 8


def signatures(word: str, shorter: int) -> list[int]:
    """Keys of ``word`` for partners one edit away, where the shorter of both has ``shorter`` letters."""
    found, half = [], shorter // 2
    behind = len(word) - (shorter - half)
    for side, same, rest in ((0, word[:half], word[half:]), (1, word[behind:], word[:behind])):
        parts, seen = [0] * PARTS, Counter()
        for letter in rest:
            part, code = _place(letter, seen[letter])
            parts[part] += code
            seen[letter] += 1
        base = int.from_bytes(blake2b(f"{shorter} {side} {same}".encode(), digest_size=7).digest(), "little")
        # numbers, unlike strings, hash alike in every process
        found += [hash((base, *(v for p in kept for v in (p, parts[p])))) for kept in CHOICES]
    return found


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n``: every pair of different ``words`` (word, n) one edit apart, in both directions."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, b.num_rows, 4096):
                some, of, keys, longer = b.slice(at, 4096), [], [], []
                for i, word in enumerate(some.column(0).to_pylist()):
                    for is_longer in (False, True):
                        found = signatures(word, len(word) - is_longer)
                        keys += found
                        of += [i] * len(found)
                        longer += [is_longer] * len(found)
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(longer), *some.take(pa.array(of, pa.int64())).columns],
                                                 ["key", "longer", "word", "n"])

    keys = stored(words.select("word", "n").mapInArrow(rows, "key long, longer boolean, word string, n long"), "spelling-keys")
    first = keys.where(~F.col("longer")).select("key", F.col("word").alias("a"), F.col("n").alias("a_n"))
    other = keys.select("key", "longer", F.col("word").alias("b"), F.col("n").alias("b_n"))
    pairs = first.join(other, "key").where((F.col("longer") | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)) \
        .select("a", "a_n", "b", "b_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("pair")).select("pair.*")


def follow(forms: DataFrame) -> DataFrame:
    """``word, root``: the last word that ``forms`` (word, form; free of cycles) lead to.  Every round doubles the steps taken."""
    while True:
        ahead = forms.select(F.col("word").alias("form"), F.col("form").alias("next"))
        moved = stored(forms.join(ahead, "form", "left").select(
            "word", F.coalesce("next", "form").alias("form"), F.col("next").isNotNull().alias("moved")), "spelling-roots")
        forms = moved.select("word", "form")
        if moved.where("moved").isEmpty():
            return forms.withColumnRenamed("form", "root")


def group_variants(words: DataFrame, least: int = 3, lead: float = 2.0) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word of ``words`` (word, n) with ``least`` occurrences.

    A word's ``form`` is the most frequent word one inserted, deleted or replaced letter away (of equal ones, the
    first in code-point order), if that is at least ``lead`` times as frequent; else null.  ``root`` is where
    forms lead in the end, ``n_near`` the number of words one edit away.  ``lead`` must exceed 1.
    """
    words = stored(words.where(F.col("n") >= least).select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    leads = -F.col("best.less") >= F.col("n") * lead
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.near")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "spelling-forms")
    roots = follow(found.where("form IS NOT NULL").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
