"""Merkle manifests against trees built in plain Python."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starforge.llm import merkle


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings up to the root as one text."""
    proofs, below = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 16)
        for i in runs:
            for k, leaves in enumerate(below[i:i + 16]):
                for leaf in leaves:
                    proofs[leaf] += "".join(nodes[i:i + k] + nodes[i + k + 1:i + 16])
        below = [sum(below[i:i + 16], []) for i in runs]
        nodes = [digest("".join(nodes[i:i + 16])) for i in runs]
    return nodes[0], proofs


def expected(rows: list[tuple]) -> list[tuple]:
    groups = {}
    for source, key, leaf in rows:
        groups.setdefault(source, []).append((key is not None, key or 0, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: plain_tree([leaf for *_, leaf in sorted(groups[s])]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    return sorted(((s or "", leaf, trees[s][0], root, proof + up) for s, up in zip(names, above)
                   for (*_, leaf), proof in zip(sorted(groups[s]), trees[s][1])), key=str)


def found(spark, rows: list[tuple]) -> list[tuple]:
    df = merkle.manifest(spark.createDataFrame(rows, "source string, id long, leaf string"), "source", "id")
    folds = df.select("leaf", "root", merkle.folded(F.col("leaf"), F.col("steps")).alias("up"),
                      merkle.folded(F.lit("other"), F.col("steps")).alias("wrong")).collect()
    assert all(r.up == r.root != r.wrong for r in folds) and len(folds) == len(rows)
    return sorted(((r[0] or "", *r[1:]) for r in df.select("source", "leaf", "subroot", "root", merkle.siblings(F.col("steps"))).collect()), key=str)


def test_equals_plain_trees(spark):
    spread = [-(1 << 63), -65, -64, -1, 0, 63, 64, 1 << 20, 1 << 40, (1 << 63) - 1]
    rows = [("big", i * 3, digest(f"b{i}")) for i in range(300)] + [("é", k, digest(f"s{k}")) for k in spread]
    rows += [("one", 7, digest("o")), (None, 1, digest("n")), ("", 2, digest("e")), ("17", 5, digest("x"))]
    rows += [(f"s{i}", i, digest(f"m{i}")) for i in range(20)]
    assert found(spark, rows) == expected(rows)


def test_repeated_and_null_keys(spark):
    rows = [("a", i // 3, digest(f"{i // 2}")) for i in range(90)] + [("a", None, digest(f"none{i}")) for i in range(20)]
    rows += [("b", None, digest("b")), ("a", 500, digest("last"))]
    assert found(spark, rows) == expected(rows)


@pytest.mark.parametrize("rows", [[("a", 1, "leaf")], [("a", 1, "leaf"), ("b", 1, "leaf")], []])
def test_few_rows(spark, rows):
    assert found(spark, rows) == (expected(rows) if rows else [])


def test_row_digest_tells_nulls_and_borders_apart(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", "é")], "x string, y string")
    texts = ["1:a2:bc", "2:ab1:c", "-1:-", "1:--", "0:2:é"]
    assert [r[0] for r in df.select(merkle.row_digest("x", "y")).collect()] == [digest(t) for t in texts]
