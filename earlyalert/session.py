"""Session helpers: lineage cutting through the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (HDFS, S3, a shared mount).
    If the SparkContext already has a checkpoint directory it wins; otherwise
    the session setting is applied to the context.  Nothing machine-local is
    invented here: a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative jobs need a shared folder "
            "to cut lineage (set it when the session is created)"
        )
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and drop its lineage.

    Reliable checkpoints survive executor loss, unlike local checkpoints.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder, for job outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh Parquet folder under the shared checkpoint folder and read it back.

    The copy survives lost executors, has no lineage, and its size estimate is
    the size of its files.  A checkpointed DataFrame keeps the estimate of the
    plan behind it instead, which loops multiply round by round.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """Spark's file system for a path of any scheme, and the path in its form."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), place


# Parquet options for tables whose rows are megabytes long.  By default a writer looks at its size only
# after 100 rows, and both it and the reader hold all of them in memory.
LONG_ROWS = {"compression": "zstd", "parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}


class Scratch:
    """Stored tables that can be deleted as soon as later ones are stored.

    Only folders that this object wrote itself are ever deleted.
    """

    def __init__(self) -> None:
        self._paths: dict[int, tuple[DataFrame, str]] = {}

    def store(self, df: DataFrame, name: str, long_rows: bool = False) -> DataFrame:
        """As :func:`store`, and remember where.  ``long_rows`` keeps few rows in memory at a time."""
        path = scratch_path(df.sparkSession, name)
        df.write.options(**(LONG_ROWS if long_rows else {})).parquet(path)
        table = df.sparkSession.read.schema(df.schema).parquet(path)
        self._paths[id(table)] = table, path
        return table

    def free(self, *tables: DataFrame) -> None:
        """Delete tables made by :meth:`store`.  Nothing that still reads them may run later."""
        for table in tables:
            _, path = self._paths.pop(id(table))
            files, folder = file_system(table.sparkSession, path)
            files.delete(folder, True)


@contextmanager
def shuffles_freed(spark: SparkSession):
    """Let Spark delete the shuffle files of what is written in this block as soon as it is written.

    Otherwise they stay on disk until the Spark driver collects its garbage.
    The previous setting is restored on exit.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def wide_projections(spark: SparkSession):
    """Switch off Catalyst's constraint propagation while wide feature plans are built and run.

    Constraint inference grows exponentially with the number of derived
    columns in one projection (dummy-coded and interpolated feature sets reach
    that size).  It only adds inferred filters, so results do not change.  The
    previous setting is restored on exit; work inside the block should be
    materialised (checkpointed or cached) before leaving it.
    """
    key = "spark.sql.constraintPropagation.enabled"
    before = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def unsorted_writes(spark: SparkSession, folders: int):
    """Let each task of a partitioned write keep a file open for each of a few folders.

    Otherwise it sorts its rows by folder first, and what doesn't fit its memory
    spills to disk.  The previous setting is restored on exit.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key, "0")
    spark.conf.set(key, str(folders))
    try:
        yield
    finally:
        spark.conf.set(key, before)
