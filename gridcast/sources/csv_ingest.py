"""Typed reading of CSV files that may hold damaged lines.

A line that does not fit the schema is set aside whole instead of stopping the
job or turning into a row of guesses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridcast.session import run_name, work_path

#: How the files are written: quotes inside text are doubled, and outer spaces belong to the text.
CSV_FORMAT = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
              "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]"}


def _lines(spark: SparkSession, path: str, schema: T.StructType, bad_line: str) -> DataFrame:
    """One row per line. Spark checks only the columns that a query reads, so
    this is for reading all of them."""
    raw = T.StructType([*schema.fields, T.StructField(bad_line, T.StringType())])
    lines = (spark.read.schema(raw).options(**CSV_FORMAT, header="true", multiLine="true", mode="PERMISSIVE",
                                            columnNameOfCorruptRecord=bad_line).csv(path))
    text = {f.name for f in schema if isinstance(f.dataType, T.StringType)}
    value = lambda c: F.when(F.col(bad_line).isNull(), F.nullif(F.col(c), F.lit("")) if c in text else F.col(c))
    return lines.select(*[value(c).alias(c) for c in schema.names], bad_line)


def ingest_csv(spark: SparkSession, path: str, schema: T.StructType, job: str, bad_line: str = "bad_line") -> tuple[DataFrame, DataFrame]:
    """Write the good rows of the CSV files below ``path`` as a typed table and
    the damaged lines to a quarantine; return both as written. Header lines are
    left out, and the files are parsed once.

    A good line becomes a row with the types of ``schema``. One with too few or
    too many fields, or a value that is not of its column's type, goes to the
    quarantine whole, as ``bad_line``. An empty field and empty text are NULL;
    NaN stays NaN. A quoted line break belongs to its text, so files aren't
    split: a task reads a whole one, and a quote that is never closed takes the
    following lines along.
    """
    lines = _lines(spark, path, schema, bad_line).withColumn("damaged", F.col(bad_line).isNotNull())
    path = work_path(spark, run_name(job), "lines")
    # Two partitions make few files without gathering their rows first.
    lines.write.mode("overwrite").partitionBy("damaged").parquet(path)
    written = spark.read.schema(lines.schema).parquet(path)
    return written.where("not damaged").select(*schema.names), written.where("damaged").select(bad_line)
