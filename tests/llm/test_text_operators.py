"""Licences, quality, languages, token files, counts and packing on small made-up texts."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starforge.llm import language, licenses, packing, quality, queries, token_counts, token_files, word_ids
from starforge.session import scratch_path

ODD = [None, "", " ", "\n", "a", "a \n b  c", "tab\there", "x<|endoftext|>y z", "^ a^b ^^ c", "It's 12 o'clock, isn't it? ½",
       "Ünïcödé ́ ﻿a 一二 nb\xa0sp a b", "word " * 9000, "word " * 9000, "a\n\n\n b\r\n", "no_space" * 3000]
TOKENIZERS = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1.0) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, labels string, score double").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def library_ids(name, end):
    t = Tokenizer.from_file(f"{TOKENIZERS}/{name}")
    return {i: t.encode(x or "", add_special_tokens=False).ids + end for i, x in enumerate(ODD)}


def plain_places(text):
    """Every place of a base phrase, by comparing words one by one."""
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), sorted((i, t.label) for t in licenses.BASE_TEMPLATES for i in range(len(words))
                              if words[i:i + len(t.phrase)] == t.phrase)


def test_license_places_equal_a_plain_search(spark):
    rnd = random.Random(5)
    words = "gnu general public license apache mit cc by the version 2 0 sa été".split()
    texts = [None, "", "!!", "GNU General-Public LICENSE", "mit license mit license"] + [
        rnd.choice([" ", ", ", "\n"]).join(rnd.choices(words, k=rnd.choice([3, 50, 400]))) for _ in range(60)]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in rows:
        n, places = plain_places(texts[r.doc_id])
        assert (r.n_words, r.n_base) == (n, len(places))
        assert (r.first_word, r.last_word) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1


def test_license_scan_replaces_clashing_columns(docs, empty):
    assert licenses.scan_licenses(docs).where("labels = 'clash'").count() == 0
    assert licenses.scan_licenses(empty).count() == 0


def test_token_files_give_back_the_library_ids_in_order(spark, docs, empty):
    want, start = library_ids("byte_bpe_50k.json", [0]), 0
    for bits in (1, 8):
        folder, start = scratch_path(spark, "ids"), 0
        token_files.write_token_files(docs, folder, f"{TOKENIZERS}/byte_bpe_50k.json", end_id=0, bits=bits)
        for r in token_files.read_token_files(spark, folder).orderBy("doc_id").collect():
            assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want[r.doc_id]
            start += len(want[r.doc_id])
        assert start == sum(map(len, want.values()))
    folder = scratch_path(spark, "ids")
    token_files.write_token_files(empty, folder, f"{TOKENIZERS}/byte_bpe_50k.json", end_id=0)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    want = library_ids("byte_bpe_50k.json", [])
    for r in token_counts.count_tokens(docs, f"{TOKENIZERS}/byte_bpe_50k.json", 512).collect():
        assert (r.n_tokens, r.n_bytes) == (len(want[r.doc_id]), len((ODD[r.doc_id] or "").encode()))
        assert r.over_limit == (r.n_tokens > 512)
    assert token_counts.count_tokens(empty, f"{TOKENIZERS}/byte_bpe_50k.json", 512).count() == 0
    with pytest.raises(ValueError):
        token_counts.TokenCounter(f"{TOKENIZERS}/word_bpe_49k.json")


def test_packing_places_every_token_once_without_gaps(docs, empty):
    want = library_ids("word_bpe_49k.json", [2])
    pieces = packing.pack_documents(docs, f"{TOKENIZERS}/word_bpe_49k.json", end_id=2).collect()
    for i, ids in want.items():
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids
    for s in {p.sequence_id for p in pieces}:
        own = sorted((p for p in pieces if p.sequence_id == s), key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)]).tolist()[:-1]
        assert sum(p.length for p in own) <= 4096
    assert packing.pack_documents(empty, f"{TOKENIZERS}/word_bpe_49k.json", end_id=2).count() == 0


def test_cut_pieces_waste_little():
    for n in range(1, 9000, 7):
        lengths = packing.piece_lengths(n, 4096)
        assert sum(lengths) == n and all(4096 // (4096 // x) - x <= max(16, 4096 // (4096 // x) // 64) for x in lengths)


def test_held_out_quality(spark, sf001):
    scored = queries.quality_scores(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").collect()
    good, bad = ([r.score for r in scored if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.9
    assert np.mean([g >= 0.3 for g in good]) > 0.95


def test_quality_scores_of_odd_texts(docs, empty):
    network = quality.ByteNetwork()
    scores = {r.doc_id: r.score for r in quality.score_quality(docs, network).collect()}
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert scores[0] == scores[1] and scores[11] == scores[12]
    assert quality.score_quality(empty, network).count() == 0


def test_held_out_languages(spark, sf001):
    found = queries.document_languages(spark, sf001).where("held_out").join(
        spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang"), "doc_id")
    right, kept = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.avg((~F.col("rejected")).cast("int"))).first()
    assert right > 0.93 and kept > 0.97


def test_languages_of_odd_texts(docs, empty):
    samples = {"x": b"word word words", "y": b"autre mots encore"}
    found = {r.doc_id: r for r in language.identify_languages(docs, samples).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    assert all(r.rejected and r.score == 0 for i, r in found.items() if i < 4)
    assert found[11].lang_pred == "x"
    assert {r.lang_pred for r in language.identify_languages(docs, {}).collect()} == {"und"}
    assert language.identify_languages(empty, samples).count() == 0 and language.learn_languages(
        empty.selectExpr("text", "labels AS lang")) == {}


def test_languages_of_mostly_copies_are_learned(spark):
    rows = spark.range(40_000).selectExpr("concat('word', id % 4) AS text", "concat('lang', id % 4) AS lang")
    assert set(language.learn_languages(rows)) == {"lang0", "lang1", "lang2", "lang3"}


def test_languages_are_learned_from_whole_texts(spark):
    opening, body = "opening " * 60, "concat_ws(' ', transform(sequence(1, 400), i -> translate(id * 1000 + i, '0123456789', 'abcdefghij')))"
    rows = spark.range(400).selectExpr(f"concat('{opening}', {body}) AS text", "'x' AS lang")
    learned = language.learn_languages(rows)["x"]
    assert learned.count(b"opening") * len(b"opening ") < len(learned) / 2


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id")).withColumn("fold", queries.fold(5)).collect()
    assert all(r.fold == zlib.crc32(str(r.doc_id).encode()) % 5 for r in rows)


def test_languages_and_quality_learn_from_long_texts_only(spark):
    """Made-up texts of two alphabets, each longer than the passages that are learned from."""
    rows = [(i, ("uno dos tres cuatro " if i % 2 else "raz dwa trzy cztery ") * 5000 + str(i), "es" if i % 2 else "pl", i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    known = language.learn_languages(docs)
    assert set(known) == {"es", "pl"} and all(0 < len(sample) <= 64_000 for sample in known.values())
    found = docs.select("lang", language.language_of(docs["text"], known)["lang_pred"]).collect()
    assert all(r[0] == r[1] for r in found)
    scores = quality.score_quality(docs, quality.learn_quality(docs, docs.select("doc_id", "label"))).orderBy("doc_id").collect()
    assert min(r.score for r in scores if r.doc_id % 2) > max(r.score for r in scores if r.doc_id % 2 == 0)


def test_encoders_remember_a_bounded_number_of_bytes():
    """Made-up lines of a script without spaces, each a single long word."""
    rng, path = random.Random(4), queries.tokenizer("byte_bpe_50k.json")
    lines = ["".join(rng.choices("日本語東京大学", k=400)) for _ in range(300)] + ["and the rest"] * 3
    ids, counts = word_ids.WordIds(path, most_held=50_000), token_counts.TokenCounter(path, most_held=50_000)
    plain = Tokenizer.from_file(path)
    for line in lines:
        text = f"{line} {line[::-1]}"
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids.encode([text])[0], word_ids.ID).tolist() == expected and counts.count(text) == len(expected)
        assert sum(map(len, ids._known)) < 50_000 and sum(map(len, counts._known)) < 50_000
