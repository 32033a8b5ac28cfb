"""Materialised job outputs below the shared work folder.

Writing a table and reading it back both publishes the result and cuts the
lineage, so a lost executor recomputes from the written files rather than
from the raw input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcast.session import work_path
from gridcast.sources.sinks import write_partitioned, write_table


def materialise(spark: SparkSession, df: DataFrame, job: str, name: str,
                partition_cols: list[str] | None = None) -> DataFrame:
    """Write ``df`` as ``<work>/<job>/<name>`` and return the written table,
    columns in their original order and types."""
    path = work_path(spark, job, name)
    if partition_cols:
        write_partitioned(df, path, partition_cols)
    else:
        write_table(df, path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
