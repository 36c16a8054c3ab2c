"""Source tables stored as ``<name>.parquet`` files or directories under one source directory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from parcelworks.sources.folders import Folder


def table_path(source_dir: str, table: str) -> str:
    """Return the path of a source table."""
    return f"{str(source_dir).rstrip('/')}/{table}.parquet"


def read_table(
    spark: SparkSession, source_dir: str, table: str, schema: str | None = None
) -> DataFrame:
    """Read a source table, inferring the schema from its files unless ``schema`` is given."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(source_dir, table))


def stream_table(
    spark: SparkSession, source_dir: str, table: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read a source table as a stream of its existing and newly arriving files."""
    path = table_path(source_dir, table)
    if Folder(spark, path).is_file():
        # The file stream source accepts a directory or a glob pattern, but not a plain file path.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        # By default, Spark skips files modified more than a week before the newest file.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def compute_fingerprint(
    spark: SparkSession, source_dir: str, tables: Iterable[str]
) -> str:
    """Compute a fingerprint of the current state of ``tables`` using only file metadata."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([table_path(source_dir, table) for table in tables])
    )
    checksum_df = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(checksum_df.first())).encode()).hexdigest()[:20]
