"""Merkle manifest of a dataset: proves row by row that a copy is complete and unchanged.

Rows are leaves; each group of rows (a source, say) has a tree of its own, and the roots of all groups
are the leaves of the tree above.  A leaf's place is its rank among the keys of its group.  Keys are
kept as bitmaps: one 64-bit word for every 64 neighbouring keys that occur.  Directories
of the keys before each word, block of words, and so on turn a key into its rank, so leaves are never
sorted.  From then on places are the only keys: ``place >> 4`` names the array of 16 slots that a
node belongs to, and each array becomes one node of the next level.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.operators.keys import dense_ids
from starforge.session import stored

WIDTH_BITS = 4
"""A node joins up to 2**4 nodes of the level below."""
BLOCK_BITS = 14
"""Every directory above the bitmaps sums up to 2**14 entries of the one below."""
BLOCKS = 3
NAMELESS = -(1 << 58)
"""Bitmap word of null keys: before that of the smallest key."""
STEPS = "array<struct<before: string, after: string>>"


def row_digest(*columns: str) -> Column:
    """Lower-case hex SHA-256 of a row: for every column its length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (_group, _key, _leaf and more) with ``_place``: the rank from 0 of a row's key in its group.

    Null keys come first.  Rows with equal keys follow each other by leaf; equal ones of those take any order.
    """
    rows = rows.withColumn("_word", F.coalesce(F.shiftright("_key", 6), F.lit(NAMELESS)))
    words = stored(rows.groupBy("_group", "_word").agg(
        F.expr("bit_or(shiftleft(1L, cast(coalesce(_key, 0) & 63 AS int)))").alias("_bits"), F.count("*").alias("_n")), "bitmaps")

    levels = [words.select("_group", F.col("_word").alias("_block"), "_n")]
    for _ in range(BLOCKS):
        levels.append(levels[-1].groupBy("_group", F.shiftright("_block", BLOCK_BITS).alias("_block")).agg(F.sum("_n").alias("_n")))
    starts = None
    for level in reversed(levels):
        level = level.withColumn("_above", F.shiftright("_block", BLOCK_BITS)) if starts is not None else level.withColumn("_above", F.lit(0))
        before = F.sum("_n").over(Window.partitionBy("_group", "_above").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
        level = level.select("_group", "_block", "_above", F.coalesce(before, F.lit(0)).alias("_before"))
        if starts is not None:
            level = level.join(starts.toDF("_group", "_above", "_start"), ["_group", "_above"]).withColumn("_before", F.col("_before") + F.col("_start"))
        starts = level.select("_group", "_block", "_before")
    words = stored(words.join(starts.toDF("_group", "_word", "_start"), ["_group", "_word"]), "rank-directory")

    helpers = ["_word", "_bits", "_n", "_start"]
    below = F.expr("bit_count(_bits & ~shiftleft(-1L, cast(coalesce(_key, 0) & 63 AS int)))")
    repeats = F.col("_n") > F.bit_count("_bits")
    placed = rows.join(words.where(~repeats), ["_group", "_word"]).withColumn("_place", F.col("_start") + below).drop(*helpers)
    repeated = words.where(repeats)
    if repeated.isEmpty():
        return placed
    # a bitmap has one place for each key: rows of words with repeated keys are numbered instead
    numbered = dense_ids(rows.join(repeated, ["_group", "_word"]), ["_group", "_word", "_key", "_leaf"], "_number")
    first = numbered.groupBy("_group", "_word").agg(F.min("_number").alias("_first"))
    return placed.unionByName(numbered.join(first, ["_group", "_word"]).withColumn(
        "_place", F.col("_start") + F.col("_number") - F.col("_first")).drop("_number", "_first", *helpers))


def climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of every group, and the slot arrays of each level from the lowest.

    ``nodes`` has _group, _left (nodes of the group), _place and _node.  Groups that are down to one node wait
    for the others.
    """
    arrays, most = [], nodes.agg(F.max("_left")).first()[0] or 1
    while most > 1:
        slots = nodes.groupBy("_group", "_left", F.shiftright("_place", WIDTH_BITS).alias("_place")).agg(
            F.transform(F.sort_array(F.collect_list(F.struct("_place", "_node"))), lambda s: s["_node"]).alias("_slots"))
        arrays.append(stored(slots, "tree-level"))
        most = -(-most >> WIDTH_BITS)
        nodes = arrays[-1].select(
            "_group", F.expr(f"(_left + {(1 << WIDTH_BITS) - 1}) >> {WIDTH_BITS}").alias("_left"), "_place",
            F.when(F.col("_left") > 1, F.sha2(F.array_join("_slots", ""), 256)).otherwise(F.col("_slots")[0]).alias("_node"))
    return nodes.select("_group", F.col("_node").alias("_root")), arrays


def _with_step(slot: Column) -> Column:
    """The siblings of a slot in front of the steps above its array; a group's only node has none."""
    step = F.struct(F.array_join(F.slice("_slots", F.lit(1), slot), "").alias("before"),
                    F.array_join(F.slice("_slots", slot + 2, F.size("_slots")), "").alias("after"))
    return F.when(F.col("_left") > 1, F.concat(F.array(step), "_steps")).otherwise(F.col("_steps"))


def descend(arrays: list[DataFrame], top: DataFrame) -> DataFrame:
    """``_group, _place, _left, _slots, _steps`` of the lowest slot arrays: their nodes, and the siblings on the way
    from the array's node to the root.  ``top`` has _group and the _steps above each group's root."""
    steps = top.withColumn("_place", F.lit(0).cast("long"))
    for level, slots in reversed(list(enumerate(arrays))):
        steps = slots.join(steps, ["_group", "_place"])
        if level:
            steps = steps.select("_group", (F.shiftleft("_place", WIDTH_BITS)).alias("_first"), "_left", "_slots", "_steps",
                                 F.explode(F.sequence(F.lit(0), F.size("_slots") - 1)).alias("_slot")) \
                .select("_group", (F.col("_first") + F.col("_slot")).alias("_place"), _with_step(F.col("_slot")).alias("_steps"))
    return steps


def manifest(rows: DataFrame, group_col: str, key_col: str, leaf_col: str = "leaf") -> DataFrame:
    """``rows`` with ``subroot``, ``root`` and ``steps``: the siblings of a leaf on its way to the root.

    Trees join 16 nodes at a time; a last array may hold fewer, even one.  Groups are ordered by
    their text, null first, and rows in a group by key, null first; rows with equal keys are leaves of their own.  Columns
    whose names begin with ``_`` are reserved.
    """
    spark = rows.sparkSession
    rows = rows.withColumns({"_group": F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-")),
                             "_key": F.col(key_col).cast("long"), "_leaf": F.col(leaf_col)})
    placed = stored(ranked(stored(rows, "leaves")).drop("_key"), "placed-leaves")
    # stored, so that its size is known and a small one is sent to the rows instead of dealing them by group
    sizes = stored(placed.groupBy("_group").agg(F.count("*").alias("_left")), "group-sizes")
    subroots, arrays = climb(placed.join(sizes, "_group").select("_group", "_left", "_place", F.col("_leaf").alias("_node")))
    subroots = dense_ids(subroots, "_group", "_place").select(
        F.lit("").alias("_group"), F.col("_group").alias("_source"), (F.col("_place") - 1).alias("_place"), F.col("_root").alias("_node"))
    subroots = stored(subroots, "subroots").withColumn("_left", F.lit(subroots.count()).cast("long"))
    root, upper = climb(subroots.drop("_source"))
    root = root.first()
    none = F.array().cast(STEPS)
    if upper:
        over = descend(upper, spark.createDataFrame([("",)], "_group string").withColumn("_steps", none)).drop("_group", "_left")
        top = subroots.select("_source", "_place", "_left", F.col("_node").alias("subroot")).withColumns(
            {"_slot": F.col("_place").bitwiseAND(15).cast("int"), "_place": F.shiftright("_place", WIDTH_BITS)}) \
            .join(over, "_place").select(F.col("_source").alias("_group"), "subroot", _with_step(F.col("_slot")).alias("_steps"))
    else:
        top = subroots.select(F.col("_source").alias("_group"), F.col("_node").alias("subroot"), none.alias("_steps"))
    top = stored(top, "tree-top")
    if arrays:
        lowest = descend(arrays, top.select("_group", "_steps")).withColumnRenamed("_place", "_array")
        found = placed.withColumn("_array", F.shiftright("_place", WIDTH_BITS)).join(lowest, ["_group", "_array"]) \
            .withColumn("steps", _with_step(F.col("_place").bitwiseAND(15).cast("int"))).join(top.select("_group", "subroot"), "_group")
    else:
        found = placed.join(top, "_group").withColumn("steps", F.col("_steps"))
    return found.withColumn("root", F.lit(root and root["_root"])).select(*(c for c in rows.columns if c[0] != "_"), "subroot", "root", "steps")


def siblings(steps: Column) -> Column:
    """All siblings of a leaf, level by level and left to right, as one text."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that ``leaf`` leads to with the siblings in ``steps``: that of the manifest if the row is unchanged."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
