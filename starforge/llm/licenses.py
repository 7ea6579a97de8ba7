"""Finds software and content licences in documents with a positional rare-word index.

Every licence is described by short templates: the words of its usual notice and
the key phrase that must stand in it.  The index keeps, for each template, its
words and their relative positions.  A document is matched in three steps:

1. look up the places of each template's *anchor*, the word of its key phrase that
   the fewest documents hold (document frequencies are counted over all documents);
2. keep an anchor's place when the other words of the key phrase stand at their
   relative positions;
3. score the place by the share of the template's rarest words found at theirs.

Everything is a column expression over one array of words per document: no row is
exploded, so one document full of licence words costs no more than its length.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NON_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    label: str
    key_phrase: str
    notice: str = ""
    """Words around the key phrase in the usual notice; must contain the phrase."""

    @property
    def words(self) -> list[str]:
        return (self.notice or self.key_phrase).split()

    @property
    def phrase(self) -> list[str]:
        return self.key_phrase.split()

    @property
    def phrase_at(self) -> int:
        n = len(self.phrase)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.phrase)


BASE_TEMPLATES = (
    Template("gpl", "gnu general public license"),
    Template("apache", "apache license"),
    Template("cc-by", "cc by"),
    Template("mit", "mit license"),
)

# Wording of well-known licence notices, lower-cased and without punctuation.
NOTICE_TEMPLATES = (
    Template("agpl", "gnu affero general public license"),
    Template("lgpl", "gnu lesser general public license"),
    Template("gpl-3", "gnu general public license version 3"),
    Template("gpl-2", "gnu general public license version 2"),
    Template("apache-2", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Template("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Template("mit", "permission is hereby granted free of charge",
             "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd", "redistribution and use in source and binary forms",
             "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("isc", "permission to use copy modify and or distribute this software",
             "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Template("unlicense", "free and unencumbered software released into the public domain"),
    Template("cc-by-nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa"),
    Template("cc-by-nd", "cc by nd"),
    Template("cc0", "cc0"),
)

RARE_WORDS = 4
"""How many of a template's rarest words its score looks at."""


def license_words(text: Column) -> Column:
    """The words of ``text``: A-Z lower-cased, split at ASCII characters other than
    letters and digits; null counts as empty."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lower, NON_WORD), lambda w: w != "")


def document_frequency(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, int]:
    """In how many documents each word of ``vocabulary`` stands (0 included).

    The result has one entry per word of the templates, so its size is fixed.
    """
    found = F.array_distinct(F.filter(license_words(F.col(text_col)), lambda w: w.isin(vocabulary)))
    rows = docs.select(F.explode(found).alias("word")).groupBy("word").count().collect()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in rows}


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    base: tuple[Template, ...] = BASE_TEMPLATES,
    more: tuple[Template, ...] = NOTICE_TEMPLATES,
) -> DataFrame:
    """``docs`` plus the licences of each document; one row for each row of ``docs``.

    Added columns: ``n_words``; ``license_places`` (array of label, start and score,
    all matches of all templates); ``n_base``, ``first_word`` and ``last_word`` (number
    of places of the ``base`` phrases, their smallest and largest start, words counted
    from 0, null without any); ``base_labels`` and ``labels`` (distinct, sorted, joined
    by commas, empty without any); ``score`` (best match, 0 without any).

    Null and empty texts have no words and no labels.  Columns of ``docs`` with one of
    these names are replaced.
    """
    templates = (*base, *more)
    frequency = document_frequency(docs, sorted({w for t in templates for w in t.words}), text_col)
    by_rarity = lambda words: sorted(set(words), key=lambda w: (frequency[w], w))
    anchors = sorted({by_rarity(t.phrase)[0] for t in templates})

    words = F.col("_words")
    at = lambda i: F.get(words, i)
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())

    def places(t: Template) -> Column:
        phrase, anchor = t.phrase, by_rarity(t.phrase)[0]
        rare = by_rarity(t.words)[:RARE_WORDS]
        offset = phrase.index(anchor)

        def stands(h: Column) -> Column:
            others = [at(h["at"] + (k - offset)) == w for k, w in enumerate(phrase) if k != offset]
            return reduce(lambda a, b: a & F.coalesce(b, F.lit(False)), others, h["word"] == anchor)

        def scored(h: Column) -> Column:
            start = h["at"] - offset
            found = [F.coalesce(at(start + (t.words.index(w) - t.phrase_at)) == w, F.lit(False)).cast("int") for w in rare]
            return F.struct(F.lit(t.label).alias("label"), start.cast("long").alias("start"),
                            (reduce(lambda a, b: a + b, found) / len(rare)).alias("score"))

        return F.transform(F.filter(F.col("_hits"), stands), scored)

    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda p: p["label"]))), ",")
    starts = F.transform(F.col("_base"), lambda p: p["start"])
    return (
        docs.withColumn("_words", license_words(F.col(text_col)))
        .withColumn("_hits", hits)
        .withColumns({"_base": F.concat(*map(places, base)), "_more": F.concat(*map(places, more)) if more
                      else F.array().cast("array<struct<label:string,start:bigint,score:double>>")})
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "license_places": F.concat("_base", "_more"),
            "n_base": F.size("_base").cast("long"),
            "first_word": F.array_min(starts),
            "last_word": F.array_max(starts),
            "base_labels": joined(F.col("_base")),
        })
        .withColumns({
            "labels": joined(F.col("license_places")),
            "score": F.coalesce(F.array_max(F.transform("license_places", lambda p: p["score"])), F.lit(0.0)),
        })
        .drop("_words", "_hits", "_base", "_more")
    )

