"""Neighbours, near duplicates, benchmark leaks and archives against plain versions."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from starforge.llm import decontaminate, near_dup, neighbours, warc
from starforge.llm.shingles import mix
from starforge.session import scratch_path


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [rng.standard_normal(8).round(2).tolist() for _ in range(300)]
    vectors[50:90] = [vectors[50]] * 40  # repeated vectors: ties go to the smaller id
    vectors += [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1e-320] + [0.0] * 7, [1e6] * 8]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").repartition(5)
    usable = {i: np.array(v, np.float32).astype(float) for i, v in enumerate(vectors)
              if v and None not in v and np.isfinite(v).all() and np.float32(v).any()}
    found = {}
    for r in neighbours.nearest(df, df.where("vec_id % 10 = 0"), 5, query_rows=7, block_rows=40).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = {q: sorted(((i, float((v * usable[q]).sum())) for i, v in usable.items() if i != q), key=lambda x: (-x[1], x[0]))[:5]
            for q in usable if q % 10 == 0}
    assert found == want
    few = df.where("vec_id < 3")
    assert neighbours.nearest(few, few, 20).count() == 6 and neighbours.nearest(df.where("vec_id < 0"), few, 20).count() == 0


def bag(text):
    words = re.findall(r"[0-9a-z\x80-￿]+", (text or "").lower())
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def test_signatures_estimate_weighted_similarity():
    rng, estimates = np.random.default_rng(0), []
    a, b = ({i: int(rng.integers(1, 9)) for i in range(*r)} for r in ((0, 300), (60, 340)))
    exact = similarity(Counter(a), Counter(b))
    for k in range(20):
        keys = mix(np.array([*a, *b], np.uint64) + np.uint64(1000 * k)) >> np.uint64(16)
        r = near_dup.signatures(np.repeat([0, 1], [len(a), len(b)]), keys, np.array([*a.values(), *b.values()]), 2)
        estimates.append((r[0] == r[1]).mean())
    assert abs(np.mean(estimates) - exact) < 0.03


def test_near_duplicate_classes_equal_brute_force(spark):
    rnd, texts = random.Random(1), [None, "", "!!", "one two", "One, two!", "a b c d e " * 30, "a b c d e " * 33, "a b c d e " * 60]
    words = [f"w{i}" for i in range(5000)]
    for _ in range(40):
        base = rnd.choices(words, k=rnd.choice([6, 60, 200]))
        for _ in range(rnd.choice([1, 2, 5])):
            copy = list(base)
            for _ in range(rnd.randint(0, len(base) // 60)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    bags, leader = [bag(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if similarity(bags[i], bags[j]) >= 0.8:
                low, high = sorted((leader[i], leader[j]))
                leader = [low if x == high else x for x in leader]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int").repartition(4)
    assert {r.doc_id: r.class_id for r in near_dup.near_duplicates(df).collect()} == dict(enumerate(leader))
    assert near_dup.near_duplicates(df.where("doc_id < 0")).count() == 0


def test_repeated_rows_come_back_once_each(spark):
    text = " ".join(f"w{i}" for i in range(50))
    df = spark.createDataFrame([(1, text), *[(5, text)] * 3, (6, "another text")], "doc_id long, text string")
    assert sorted(map(tuple, near_dup.near_duplicates(df).collect())) == [(1, 1), (5, 1), (5, 1), (5, 1), (6, 6)]


def test_links_between_groups_cross_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_dup, "TILE", 3)
    same = np.arange(50, dtype="<u4").tobytes()
    other = np.arange(100, 150, dtype="<u4").tobytes()
    rows = [(1, 10, i, i, bytes(near_dup.REGISTERS), bytearray(same if i < 6 else other)) for i in range(10)]
    members = spark.createDataFrame(rows, "bucket long, size long, id long, component long, registers binary, bag binary")
    links = {(r.src, r.dst) for r in near_dup.links_between_groups(members, 0.8).collect()}
    reached = {0}
    for _ in range(10):
        reached |= {x for link in links if set(link) & reached for x in link}
    assert reached == set(range(6)) and all((a < 6) == (b < 6) for a, b in links)


def test_leaks_are_found_edited_and_clean_texts_left_alone(spark):
    rnd = random.Random(2)
    words = ["the", "of", "and", "in"] * 60 + [f"w{i}" for i in range(3000)]
    text = lambda n: " ".join(rnd.choices(words, k=n))
    items = [text(40) for _ in range(30)]
    edited = items[3].split()
    for k in range(0, 40, 8):
        edited[k] = "changed"
    del edited[21]
    docs = [None, "", text(3000), *(text(300) for _ in range(60)), f"{text(500)} {items[0]} {text(90)}",
            f"{text(20)}\n{items[1].upper()}!", f"{text(200)} {' '.join(edited)} {text(10)}", items[5], f"{text(5)} {items[5]}"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(3)
    bench = spark.createDataFrame([*enumerate(items), (99, None), (98, "two words"), (97, items[0])], "item_id long, text string")
    n = len(docs)
    want = {(n - 5, 0), (n - 4, 1), (n - 3, 3), (n - 2, 5), (n - 1, 5)}
    for block in (16_000_000, 2_000):  # one pass, and several over parts of the benchmark
        found = decontaminate.find_leaks(df, bench, block_bytes=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == want
    assert next(r for r in found if r.doc_id == n - 5).last_word == 539
    assert decontaminate.find_leaks(df.where("doc_id < 0"), bench).count() == 0
    assert decontaminate.find_leaks(df, bench.where("item_id < 0")).count() == 0


def test_edited_copies_with_one_common_run_are_found_in_many_texts(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [w if i % 4 or i == 20 else "changed" for i, w in enumerate(item)]
    edited[17] = edited[19] = "changed"  # w20 to w23 is the only run of four words left
    assert sum(edited[i:i + 4] == item[i:i + 4] for i in range(37)) == 1
    docs = [(i, " ".join([f"a{i}"] * 50 + edited + [f"b{i}"] * 50)) for i in range(30)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = decontaminate.find_leaks(df, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.last_word) for r in found) == [(i, 7, 89) for i in range(30)]


def test_copies_with_every_fourth_word_changed_are_found(spark):
    item = [f"w{i}" for i in range(40)]
    edited = [w if i % 4 else "changed" for i, w in enumerate(item)]
    df = spark.createDataFrame([(1, " ".join(["a"] * 60 + edited)), (2, "w1 w2 w3 alone")], "doc_id long, text string")
    found = decontaminate.find_leaks(df, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]


def test_archives_round_trip(spark):
    rnd = random.Random(3)
    html = [None, "", "<p>é\r\n\r\n</p>", "same", "same", "same"] + ["".join(rnd.choices("abc \n", k=5000)) for _ in range(40)]
    pages = spark.createDataFrame([(i * 3, None if i % 7 == 0 else f"http://x/{i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string").repartition(4)
    folder = scratch_path(spark, "archives")
    files = warc.write_archives(pages, folder, roll_bytes=20_000)
    assert files.count() > 2
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i * 3)
    rows = warc.read_archives(spark, folder).collect()
    assert len(rows) == len(html)
    for r in rows:
        payload = (html[r.page_id // 3] or "").encode()
        leader = first[payload.decode()]
        assert r.payload == (payload if leader == r.page_id else None) and r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if leader == r.page_id else ("revisit", leader))
    folder = scratch_path(spark, "archives")
    warc.write_archives(pages.where("page_id < 0"), folder)
    assert warc.read_archives(spark, folder).count() == 0


def test_archives_keep_every_payload_of_a_repeated_id(spark):
    rows = [(4, "http://x/4", "same"), (5, "http://x/5", "same"), (5, "http://x/5", "other"), (5, "http://x/5", "same"), (6, None, "other"), (5, None, "")]
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = sorted((r.page_id, r.record_type, r.refers_to or 0, bytes(r.payload or b"")) for r in warc.read_archives(spark, folder).collect())
    assert found == [(4, "response", 0, b"same"), (5, "response", 0, b""), (5, "response", 0, b"other"), (5, "revisit", 4, b""),
                     (5, "revisit", 4, b""), (6, "revisit", 5, b"")]


def test_archives_keep_pages_without_ids(spark):
    rows = [(None, "http://x/1", "same"), (None, None, None), (4, "http://x/4", "same"), (5, None, "same")]
    folder = scratch_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {(r.page_id, r.record_type, r.refers_to, r.payload and bytes(r.payload)) for r in warc.read_archives(spark, folder).collect()}
    assert found == {(None, "response", None, b"same"), (None, "response", None, b""), (4, "response", None, b"same"), (5, "revisit", 4, None)}


def test_pipeline_drops_repeated_rows_and_leaks_without_ids(spark):
    import corpus_pipeline

    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    folder = scratch_path(spark, "tables")
    spark.createDataFrame([(0, text("item"))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(None, text("a")), (2, text("a")), (1, text("a")), (1, text("a")), (None, text("b")), (None, text("b")),
            (3, text("c")), (3, f"{text('d')} {text('item')}"), (None, f"{text('e')} {text('item')}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_class(spark, docs, folder)
    assert sorted(map(tuple, kept.collect()), key=str) == sorted((rows[k] for k in (2, 4, 6, 7, 8)), key=str)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, kept, folder).collect()
    assert {tuple(r) for r in clean} == {(1, text("a")), (None, text("b")), (3, text("c"))} and len(clean) == 3


@pytest.mark.parametrize("table", ["odd", "sf0001"])
def test_pipeline_stages_keep_the_columns(spark, table, request):
    import corpus_pipeline

    folder = request.getfixturevalue(table)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        if name != "packing":
            assert docs.columns == columns and 0 < docs.count() <= before
    assert docs.select("doc_id").distinct().count() <= before
