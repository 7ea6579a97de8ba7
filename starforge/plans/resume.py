"""A full refresh in recorded steps, so that a run which stops halfway is finished by the next.

Every finished step leaves a table of its own and a line in the journal of the warehouse
root: the step, a digest of what it was made from, the table's folder, its rows and the
number of the run.  A later run takes a step over when its name and inputs match a line;
a table without a line is the unfinished output of a stopped run and is never read.  As
each step's inputs include the folders of the steps before it, changed staging rows lead
to new tables all the way down.  The star is published when all of its steps are done.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators.clean import classify_staging, kept_rows, normalize_columns
from starforge.operators.reports import Warehouse
from starforge.operators.star import build_dim_borough, build_dim_complaint_type, build_dim_date, build_fact
from starforge.plans import export, layout
from starforge.plans.refresh import audit_star, new_version, publish_version

JOURNAL_SCHEMA = "step string, inputs string, folder string, row_count bigint, run int"


@dataclass(frozen=True)
class Step:
    """A finished step; ``folder`` is relative to the warehouse root."""

    step: str
    inputs: str
    folder: str
    row_count: int
    run: int


def content_digest(df: DataFrame) -> str:
    """Digest of the rows of ``df`` in any order, repeated rows included, from one pass over them."""
    names = [F.col(f"`{c}`") for c in df.columns]
    row = F.xxhash64(*names, *(c.isNull() for c in names))
    count, total, mixed = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()
    return f"{','.join(df.columns)}:{count}:{total}:{mixed}"


def read_journal(spark: SparkSession, root: str) -> list[Step]:
    """Finished steps of all runs under ``root`` (a few lines per run)."""
    journal = f"{root}/journal"
    path = spark._jvm.org.apache.hadoop.fs.Path(journal)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return []
    return [Step(*r) for r in spark.read.schema(JOURNAL_SCHEMA).json(journal).collect()]


def refresh_in_steps(spark: SparkSession, staging: DataFrame, root: str, publish: bool = True) -> Iterator[Step]:
    """Build and publish the star of ``staging`` under ``root``, yielding each step once it is finished.

    Steps: clean, dim_complaint_type, dim_borough, dim_date, service_requests, flat_extract.  The star equals
    that of ``refresh_star``.  It is published after the last step, when the iterator is exhausted; a run that
    stops earlier leaves the previous star current and its finished steps to the next run.
    """
    staging = normalize_columns(staging)
    finished = read_journal(spark, root)
    run = 1 + max((s.run for s in finished), default=0)

    def step(name: str, inputs: str, write: Callable[[str], None], count: Callable[[str], int]) -> Step:
        for old in finished:
            if (old.step, old.inputs) == (name, inputs):
                return old
        folder = f"steps/{name}-{uuid.uuid4().hex}"
        write(f"{root}/{folder}")
        new = Step(name, inputs, folder, count(f"{root}/{folder}"), run)
        spark.createDataFrame([astuple(new)], JOURNAL_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/journal")
        return new

    def read(done: Step) -> DataFrame:
        return spark.read.parquet(f"{root}/{done.folder}")

    def rows(path: str) -> int:
        return spark.read.parquet(path).count()

    clean = step("clean", content_digest(staging), lambda path: classify_staging(staging).write.parquet(path),
                 lambda path: kept_rows(spark.read.parquet(path)).count())
    yield clean
    kept = kept_rows(read(clean))
    dims = {}
    for name, build in (("dim_complaint_type", build_dim_complaint_type), ("dim_borough", build_dim_borough),
                        ("dim_date", build_dim_date)):
        dims[name] = step(name, clean.folder, lambda path: build(kept).write.parquet(path), rows)
        yield dims[name]

    types, boroughs, dates = map(read, dims.values())
    above = " ".join([clean.folder, *(d.folder for d in dims.values())])
    fact = step("service_requests", above,
                lambda path: layout.write_indexed_fact(build_fact(kept, types, boroughs), path), rows)
    yield fact

    star = Warehouse(read(fact), types, boroughs, dates)
    audit_star(star)
    flat = export.denormalize(star)
    extract = step("flat_extract", f"{above} {fact.folder}", lambda path: export.write_extract(flat, path),
                   lambda path: export.read_extract(spark, path, flat.schema).count())
    folders = {name: f"{root}/{done.folder}" for name, done in {**dims, "service_requests": fact}.items()}
    publish_version(spark, new_version(root), folders, publish)
    yield extract
