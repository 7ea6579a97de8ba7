"""Session-level helpers: shared scratch storage and table access.

Intermediate results that must survive the loss of an executor are written under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).  On a local
master with no folder configured, a private temporary folder is made for the
session; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(_CONF, None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF} is not set; point it at a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="starforge-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where one intermediate feeds several later steps (the cleaned staging
    rows feed the rejects, three dimensions and the fact).  The checkpoint lives
    in shared storage, so a lost executor does not force the whole plan to rerun.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` after writing it once as a scratch table.

    For loops that join a result with itself: a checkpoint keeps the size that was estimated for its plan,
    which such joins square every time; a table has the size of its files.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
