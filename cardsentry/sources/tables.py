"""Parquet tables with fixed schemas, read in batch or as a file stream.

No schema is ever inferred: every table has a declared ``StructType`` in
:mod:`cardsentry.schemas`, so a stream and a batch read agree on types and a
malformed file fails instead of changing the schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardsentry.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def _stream_glob(path: str) -> str:
    """A path the file stream source accepts.

    The source lists a folder or a glob; a single landed file is turned into a
    glob that matches exactly that file.
    """
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    head, last = path[:-1], path[-1]
    return f"{head}[{last}]"


def stream_table(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read landed files of table ``name`` as a stream, in file arrival order."""
    reader = spark.readStream.schema(TABLES[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))
