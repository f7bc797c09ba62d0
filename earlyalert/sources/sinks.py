"""Writers for job outputs: partition-replacing writes and keyed upserts.

Both are safe to rerun: a partitioned write replaces only the partitions
present in the new data, and a keyed upsert leaves one row per key (new rows
win).  An upsert first checkpoints the merged table to the shared checkpoint
folder, so it never overwrites the files it is reading.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from earlyalert.session import cut_lineage


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _existing(df: DataFrame, path: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.parquet(path)
    except Exception:  # no table written yet
        return None


def upsert_keyed(df: DataFrame, path: str, keys: Sequence[str]) -> DataFrame:
    """Merge ``df`` into the Parquet table at ``path`` so each key appears once (new rows win)."""
    keys = list(keys)
    fresh = df.dropDuplicates(keys)
    current = _existing(df, path)
    merged = fresh
    if current is not None:
        kept = current.select(*df.columns).join(fresh.select(*keys), keys, "left_anti")
        merged = kept.unionByName(fresh)
    merged = cut_lineage(merged)
    merged.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
