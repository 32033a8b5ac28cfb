"""Sinks. Writes are idempotent: rerunning a job replaces its output."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write CSV files with a header row, overwriting by default."""
    df.write.mode(mode).option("header", True).csv(path)


def write_table(df: DataFrame, path: str) -> None:
    """Write a Parquet table, replacing what was there."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], replace_all: bool = True) -> None:
    """Write Parquet partitioned by ``partition_cols``.

    By default the whole table is replaced, as a batch job that recomputed
    every row should. With ``replace_all=False`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite) and the others stay,
    which is how incremental jobs update a day or a grid in place.

    Rows are rebalanced on the partition columns before the write: adaptive
    execution gathers each value's rows into few tasks (few files per
    partition instead of one per task and value) and splits a value that is
    too large for one task, so a hot grid or a busy day is still written by
    several tasks.
    """
    (df.hint("rebalance", *partition_cols)
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))
