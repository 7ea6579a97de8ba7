"""Groups near-duplicate texts by the weighted Jaccard similarity of their word shingles.

A text is the bag of its runs of five words.  BagMinHash turns a bag into a signature:
every shingle owns Poisson processes over time, one per dyadic range of weights; a point at
weight u counts for all bags that hold the shingle more than u times.  The first point that
falls into each register is its value, so two bags agree in a register with a probability
equal to their weighted Jaccard similarity.  Signatures are cut into bands; texts that share
a band are candidates, and the overlap of their bags decides.

Equal bags are grouped before anything else, so thousands of copies cost one comparison.  A text is
first compared with the leader of its largest bucket, then with leaders that still belong to another group.  Buckets whose texts then still
belong to different groups are compared pair by pair between the groups, in tiles of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.llm.bytes_of import byte_groups
from starforge.llm.shingles import mix, ngram_hashes, word_hashes
from starforge.operators.graph import connected_components, merge_components
from starforge.session import stored

SHINGLE = 5
BANDS, ROWS = 40, 6
REGISTERS = BANDS * ROWS
TILE = 1000
"""Members of a bucket that one tile takes from either side."""


def bags(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, times) of the distinct shingles of each text, sorted by text and shingle.

    Shingles keep 48 bits of their hash.  At most 65,536 texts at once.
    """
    shingles, per_text = ngram_hashes(words, counts, SHINGLE)
    keys = (np.repeat(np.arange(len(counts), dtype=np.uint64), per_text) << np.uint64(48)) | (shingles >> np.uint64(16))
    keys, times = np.unique(keys, return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), times


def _uniform(seed: np.ndarray, n: int) -> np.ndarray:
    """The ``n``-th random number in (0, 1] of every seed."""
    return ((mix(seed + np.uint64((n * 0xD1342543DE82EF95) & ((1 << 64) - 1))) >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def signatures(text: np.ndarray, shingle: np.ndarray, times: np.ndarray, texts: int) -> np.ndarray:
    """BagMinHash registers (``texts`` x REGISTERS, infinite for an empty bag).

    Level 0 covers weights from 0 to 1, level j from 2**(j-1) to 2**j.  All shingles draw their next
    point together; one drops out when its time passes every register of its text.
    """
    of, seed, low, width, times_of = [], [], [], [], []
    level, here = 0, np.ones(len(text), bool)
    while here.any():
        of.append(text[here])
        seed.append(mix(shingle[here] * np.uint64(64) + np.uint64(level)))
        low.append(np.full(here.sum(), 2.0 ** (level - 1) if level else 0.0))
        width.append(np.full(here.sum(), 2.0 ** max(0, level - 1)))
        times_of.append(times[here])
        here = times > 2.0**level if level else times > 1
        level += 1
    registers = np.full((texts, REGISTERS), np.inf)
    if not of:
        return registers
    of, seed, low, width, times_of = map(np.concatenate, (of, seed, low, width, times_of))
    time, latest, draw = np.zeros(len(of)), np.full(texts, np.inf), 0
    while len(of):
        time = time - np.log(_uniform(seed, draw)) / width
        where = _uniform(seed, draw + 1)
        register = np.minimum((where * REGISTERS).astype(np.int64), REGISTERS - 1)
        # the weight within the level comes from the digits that did not choose the register
        weight = low + width * ((where * REGISTERS) % 1.0)
        counts = (weight < times_of) & (time < latest[of])
        np.minimum.at(registers.reshape(-1), of[counts] * REGISTERS + register[counts], time[counts])
        changed = np.unique(of[counts])
        latest[changed] = registers[changed].max(1)
        going = time < latest[of]
        of, seed, low, width, times_of, time = (a[going] for a in (of, seed, low, width, times_of, time))
        draw += 2
    return registers


def sketch(docs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """``id, bag_key, bands, registers`` of every text with a word: a digest of its bag, one hash per
    band, and 8 bits of each register."""
    schema = pa.schema([("id", pa.int64()), ("bag_key", pa.binary()), ("bands", pa.list_(pa.int64())), ("registers", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo, hi, data, offsets in byte_groups(b.column(1), 1 << 19):
                text, shingle, times = bags(*word_hashes(data, offsets))
                mixed = mix(signatures(text, shingle, times, hi - lo).view(np.uint64))
                bands = np.zeros((hi - lo, BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
                for k in range(ROWS):
                    bands = mix(bands * np.uint64(31) + mixed[:, k::ROWS])
                digests = (mixed >> np.uint64(56)).astype(np.uint8)
                counted = mix(shingle) * times.astype(np.uint64)
                edges = np.searchsorted(text, np.arange(hi - lo + 1)).tolist()
                some = [i for i in range(hi - lo) if edges[i] < edges[i + 1]]
                keys = [blake2b(counted[edges[i]:edges[i + 1]].tobytes(), digest_size=16).digest() for i in some]
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(lo, hi - lo).take(pa.array(some, pa.int64())), pa.array(keys, pa.binary()),
                    pa.array(list(bands[some].view(np.int64)), pa.list_(pa.int64())),
                    pa.array([digests[i].tobytes() for i in some], pa.binary())], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).where("id IS NOT NULL").mapInArrow(
        rows, "id long, bag_key binary, bands array<long>, registers binary")


def whole_bags(docs: DataFrame) -> DataFrame:
    """``id, bag`` of ``docs`` (id, text): sorted 32-bit hashes of all shingles.  The second, third ...
    occurrence of a shingle has a hash of its own, so common hashes count common occurrences."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo, hi, data, offsets in byte_groups(b.column(1)):
                shingles, n = ngram_hashes(*word_hashes(data, offsets), SHINGLE)
                found = []
                for one in np.split(shingles, np.cumsum(n)[:-1]):
                    one = np.sort(one)
                    before = np.arange(len(one)) - np.searchsorted(one, one)
                    found.append(np.unique((mix(one + before.astype(np.uint64)) >> np.uint64(32)).astype("<u4")).tobytes())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(lo, hi - lo), pa.array(found, pa.binary())], ["id", "bag"])

    return docs.mapInArrow(rows, "id long, bag binary")


def bag_similarities(a: bytes, others: list[bytes]) -> np.ndarray:
    """Weighted Jaccard similarity of one bag with each of ``others``: common shingles over all."""
    a, sizes = np.frombuffer(a, "<u4"), np.array([len(b) // 4 for b in others])
    every = np.frombuffer(b"".join(others), "<u4")
    common = a[np.minimum(np.searchsorted(a, every), len(a) - 1)] == every
    shared = np.add.reduceat(common, np.cumsum(sizes) - sizes, dtype=np.int64)
    return shared / (len(a) + sizes - shared)


def verified(pairs: DataFrame, bag: DataFrame, least: float) -> DataFrame:
    """The ``src, dst`` of ``pairs`` whose bags overlap by at least ``least``, with ``similarity``."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [bag_similarities(x, [y])[0] for x, y in zip(b.column(2).to_pylist(), b.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(found, pa.float64())], ["src", "dst", "similarity"])

    return (
        pairs.join(bag.toDF("dst", "dst_bag"), "dst").join(bag.toDF("src", "src_bag"), "src")
        .select("src", "dst", "src_bag", "dst_bag").mapInArrow(compare, "src long, dst long, similarity double")
        .where(F.col("similarity") >= least)
    )


def links_between_groups(members: DataFrame, least: float) -> DataFrame:
    """Links between texts in one bucket but different groups, one for each pair of groups.

    ``members`` has bucket, size, id, component, registers and bag.  Buckets are dealt into tiles of
    about TILE x TILE members.  Bags are compared where the registers promise ``least`` similarity,
    less four standard deviations of error.
    """
    floor = least - 4 * (least * (1 - least) / REGISTERS) ** 0.5

    def compare(tile: pd.DataFrame) -> pd.DataFrame:
        registers = np.stack([np.frombuffer(r, np.uint8) for r in tile["registers"]])
        ids, group, left, right = (tile[c].to_numpy(copy=True) for c in ("id", "component", "left", "right"))
        bag, others, found = tile["bag"].tolist(), np.flatnonzero(right), []
        for i in np.flatnonzero(left):
            near = others[group[others] != group[i]]
            near = near[(registers[near] == registers[i]).mean(1) >= floor]
            for some in (near[k:k + 256] for k in range(0, len(near), 256)):
                for j in some[bag_similarities(bag[i], [bag[j] for j in some]) >= least]:
                    if group[j] != group[i]:
                        found.append((ids[i], ids[j]))
                        group[group == group[j]] = group[i]
        return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")

    parts = F.ceil(F.col("size") / TILE).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts).cast("int")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("mine", other).alias("row"), F.greatest("mine", other).alias("column")))
    return (
        members.withColumn("parts", parts).withColumn("mine", mine).withColumn("tile", F.explode(tiles))
        .select("bucket", "tile", "id", "component", "registers", "bag",
                (F.col("mine") == F.col("tile.row")).alias("left"), (F.col("mine") == F.col("tile.column")).alias("right"))
        .groupBy("bucket", "tile").applyInPandas(compare, "src long, dst long").distinct()
    )


def near_duplicates(docs: DataFrame, least: float = 0.8, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``doc_id, class_id`` of every row of ``docs`` with an id.

    Texts are linked when their bags of five-word shingles overlap by ``least`` or more; ``class_id`` is the
    smallest id that links lead to.  Texts of one to four words are one shingle.  Null, empty and wordless
    texts are linked to nothing.  Rows repeated with their id come back as often; rows with a null id are left out.
    """
    spark = docs.sparkSession

    def between(led: DataFrame) -> DataFrame:
        return led.select(F.least("id", "leader").alias("src"), F.greatest("id", "leader").alias("dst")).distinct()

    sketches = stored(sketch(docs, text_col, id_col), "sketches")
    # copies have equal sketches: any of them stands for the text
    texts = stored(sketches.groupBy("bag_key").agg(F.min("id").alias("id"), F.first("bands").alias("bands"),
                                                 F.first("registers").alias("registers")), "texts")
    copies = stored(sketches.select("id", "bag_key").join(texts.select("bag_key", F.col("id").alias("first")), "bag_key")
                  .select("id", "first"), "copies")

    banded = texts.select("id", F.explode("bands").alias("bucket"))
    # ids crossed with a hash of the bucket put another text first in every bucket
    turned = F.col("id").bitwiseXOR(F.xxhash64("bucket"))
    leaders = banded.groupBy("bucket").agg(F.min(turned).alias("turned"), F.count("*").alias("size")).where("size > 1")
    buckets = stored(banded.join(leaders, "bucket").select(
        "bucket", "size", "id", F.col("turned").bitwiseXOR(F.xxhash64("bucket")).alias("leader")), "buckets")
    led = buckets.where("id != leader")
    met = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col)).join(buckets.select("id").distinct(), "id", "left_semi")
    bag = stored(whole_bags(met), "bags")
    # the leader of its largest bucket connects most texts of a large group with a single link each
    first = led.groupBy("id").agg(F.max(F.struct("size", "bucket", "leader")).alias("largest")).select("id", "largest.leader")
    links = stored(verified(between(first), bag, least), "links")
    groups = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")), links)
    # other leaders matter only where they belong to another group
    apart = led.join(groups.toDF("id", "mine"), "id", "left").join(groups.toDF("leader", "its"), "leader", "left") \
        .where(F.coalesce("mine", "id") != F.coalesce("its", "leader"))
    groups = stored(merge_components(groups, stored(verified(between(apart), bag, least), "links")), "groups")

    # in buckets of three and more, texts that met only the leader may belong together as well
    grouped = buckets.where("size > 2").join(groups.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    torn = grouped.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b"),
                                         F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members")).where("a != b")
    torn = torn.groupBy("members").agg(F.min("bucket").alias("bucket")).select("bucket")
    members = grouped.join(torn, "bucket", "left_semi").join(texts.select("id", "registers"), "id").join(bag, "id")
    groups = merge_components(groups, stored(links_between_groups(members, least), "links"))

    found = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "first").alias("class_id")).where("doc_id != class_id")
    found = found.groupBy("doc_id").agg(F.min("class_id").alias("class_id"))
    everyone = docs.select(F.col(id_col).cast("long").alias("doc_id")).where("doc_id IS NOT NULL")
    return everyone.join(found, "doc_id", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
