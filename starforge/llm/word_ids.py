"""Token ids of whole texts from the ``tokenizers`` library, remembering words.

Most words of a corpus repeat, so each task asks the library only for the words it
has not met and joins the remembered ids.  This is exact for tokenizers whose
pieces never reach across the start of a run of white space, which holds for
byte-level and word-end BPE.  Texts with runs of white space or with the
special tokens' opening ``<|`` go to the library whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from sys import getsizeof

import numpy as np

ID = np.dtype("<u4")
SPACES = ("  ", " \n", "\n ", "\n\n", "\t", "\r", "\v", "\f")
WIDE_SPACE = re.compile("[\\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]").search
MARK = "^"
"""Stands between words sent to the library together; words that hold it go alone."""


def remembered(known: dict, most: int) -> tuple[dict, int]:
    """The earliest entries of ``known`` that take up to ``most`` bytes, and their bytes.  Frequent words come first in
    a corpus; long ones, such as lines of scripts without spaces, hardly repeat and are forgotten."""
    kept, held = {}, 0
    for word, value in known.items():
        size = entry_size(word, value)
        if size <= 1000:
            held += size
            if held > most:
                break
            kept[word] = value
    return kept, held


def entry_size(word: str, value: object) -> int:
    """Bytes that a remembered word takes, its place in the dictionary included."""
    return getsizeof(word) + getsizeof(value) + 100


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids (``bytes``, four per token)."""

    def __init__(self, path: str, most_held: int = 1 << 27):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._encode = Tokenizer.from_file(path).encode_batch_fast
        self._known: dict[str, bytes] = {}
        self._held, self._most_held = 0, most_held
        mark = self._ids([f" {MARK}"])[0]
        self._mark = int(np.frombuffer(mark, ID)[0]) if len(mark) == ID.itemsize else None

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, ID).tobytes() for e in self._encode(texts, add_special_tokens=False)]

    def _learn(self, words: list[str], per_call: int = 64) -> None:
        """Adds ``words`` (without their leading space) to the known ones."""
        spaced = lambda w: w if w[:1] == "\n" else f" {w}"
        together = [w for w in words if MARK not in w] if self._mark is not None else []
        alone = [w for w in words if MARK in w] if together else words
        self._known.update(zip(alone, self._ids([spaced(w) for w in alone])))
        groups = [together[i:i + per_call] for i in range(0, len(together), per_call)]
        for group, raw in zip(groups, self._ids(["".join(f"{spaced(w)} {MARK}" for w in g) for g in groups])):
            start = 0
            for word, mark in zip(group, np.flatnonzero(np.frombuffer(raw, ID) == self._mark).tolist()):
                self._known[word] = raw[start:4 * mark]
                start = 4 * mark + 4

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        texts = [t or "" for t in texts]
        out: list[bytes] = [b""] * len(texts)
        whole, cut = [], {}
        for i, t in enumerate(texts):
            if "<|" in t or any(s in t for s in SPACES) or not (t.isascii() or WIDE_SPACE(t) is None):
                whole.append(i)
            elif t:
                cut[i] = (t[0] + t[1:].replace("\n", " \n")).split(" ")
        for i, ids in zip(whole, self._ids([texts[i] for i in whole])):
            out[i] = ids
        if self._held > self._most_held:
            self._known, self._held = remembered(self._known, self._most_held // 2)
        # the first word of a text has no space before it: it is encoded by itself
        firsts = self._ids([w[0] for w in cut.values()])
        parts = {i: [first, *map(self._known.get, words[1:])] for (i, words), first in zip(cut.items(), firsts)}
        unknown = {i: [k for k, ids in enumerate(p) if ids is None] for i, p in parts.items()}
        new = list({cut[i][k] for i, places in unknown.items() for k in places})
        self._learn(new)
        self._held += sum(entry_size(w, self._known[w]) for w in new)
        for i, part in parts.items():
            for k in unknown[i]:
                part[k] = self._known[cut[i][k]]
            out[i] = b"".join(part)
        return out


_encoders: dict[str, WordIds] = {}


def encoder(path: str) -> WordIds:
    """This Python worker's encoder for the tokenizer file at ``path``."""
    if path not in _encoders:
        _encoders[path] = WordIds(path)
    return _encoders[path]
