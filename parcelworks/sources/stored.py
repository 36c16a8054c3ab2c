"""Versioned tables that are safe to overwrite, append to and reuse when jobs are interrupted."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from parcelworks.sources.csv import CSV_OPTIONS
from parcelworks.sources.folders import Folder, OwnedFolder
from parcelworks.sources.scratch import scratch_scope

_log = logging.getLogger(__name__)

_FORMAT_OPTIONS = {"parquet": {}, "csv": CSV_OPTIONS}
_SCHEMA_FILE = "_schema.json"
_SUCCESS_FILE = "_SUCCESS"


class StoredTable:
    """A table that stores each write as a numbered version in its own immutable subfolder.

    A version is committed once Spark writes its success marker, so interrupted writes are ignored
    and readers keep seeing the last committed state. Use `read` for a table that is overwritten in
    full and `read_all` for an append-only table. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in _FORMAT_OPTIONS:
            raise ValueError(
                f"Unknown format {file_format!r}; use one of {list(_FORMAT_OPTIONS)}"
            )
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._format = file_format
        self._own_writes: list[OwnedFolder] = []

    def exists(self, version: int | None = None) -> bool:
        """Return whether the given version (by default, any version) is committed."""
        return bool(self._complete_writes(version))

    def last_number(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return max(self._complete_writes(), default=None)

    def write(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as ``version``, which defaults to the next version number."""
        if version is None:
            version = max(self._complete_writes(), default=-1) + 1
        name = f"write-{version:010d}-{uuid.uuid4().hex[:12]}"
        target = OwnedFolder(self.spark, f"{self.path}/{name}")
        target.write_text(_SCHEMA_FILE, df.schema.json())
        (
            df.write.format(self._format)
            .options(**_FORMAT_OPTIONS[self._format])
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .mode("append")
            .save(target.path)
        )
        self._own_writes.append(target)
        _log.info("Stored %s", target.path)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Write ``df`` as the table's new snapshot and delete older versions written by this instance.

        The previous version is retained for readers that are still using it.
        """
        self.write(df, version)
        while len(self._own_writes) > 2:
            self._own_writes.pop(0).remove()

    def read(self, version: int | None = None) -> DataFrame:
        """Read one committed version, by default the latest."""
        return self._load(list(self._complete_writes(version).values())[-1:])

    def read_if_stored(self) -> DataFrame | None:
        """Read the latest committed version, or return None if there is none."""
        return self.read() if self.exists() else None

    def read_all(self) -> DataFrame:
        """Read the union of all committed versions."""
        return self._load(list(self._complete_writes().values()))

    def read_or_build(
        self, build: Callable[[], DataFrame], version: int | None = None
    ) -> DataFrame:
        """Read a committed version, first calling ``build`` and writing its result if there is none."""
        if self.exists(version):
            _log.info("Reusing the table stored in %s", self.path)
        else:
            self.write(build(), version)
        return self.read(version)

    def _complete_writes(self, version: int | None = None) -> dict[int, str]:
        pattern = "write-*" if version is None else f"write-{version:010d}-*"
        names = self._folder.subfolders_holding(_SUCCESS_FILE, pattern)
        return {int(name.split("-")[1]): f"{self.path}/{name}" for name in names}

    def _load(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(f"No complete table is stored in {self.path}")
        schema = json.loads(Folder(self.spark, paths[-1]).read_text(_SCHEMA_FILE))
        return (
            self.spark.read.format(self._format)
            .options(**_FORMAT_OPTIONS[self._format])
            .schema(StructType.fromJson(schema))
            .load(list(paths))
        )


@scratch_scope()
def keep_result(
    spark: SparkSession,
    folder: str,
    name: str,
    build: Callable[..., DataFrame],
    *arguments: object,
) -> DataFrame:
    """Return the result table ``name`` in ``folder``, building it from ``arguments`` if not yet committed."""
    return StoredTable(spark, f"{folder}/{name}").read_or_build(
        lambda: build(*arguments)
    )


class ObservedResult(NamedTuple):
    """A stored table, its row count, and the aggregate metrics observed while writing it."""

    table: DataFrame
    rows: int
    totals: Mapping[str, Any]


def keep_measured(
    spark: SparkSession,
    folder: str,
    name: str,
    build: Callable[..., DataFrame],
    *arguments: object,
    totals: Mapping[str, str] | None = None,
) -> ObservedResult:
    """Run `keep_result`, observing the row count and the named SQL aggregates ``totals`` during the write.

    Metrics are collected in the write's final stage, where Spark counts a retried task only once.
    An already committed table is counted from its files and returned without totals.
    """
    already_exists = StoredTable(spark, f"{folder}/{name}").exists()
    observation = Observation()
    aggregates = [
        expr(sql).alias(metric)
        for metric, sql in {"_rows": "count(*)", **(totals or {})}.items()
    ]
    result_df = keep_result(
        spark, folder, name, lambda: build(*arguments).observe(observation, *aggregates)
    )
    metrics = {"_rows": result_df.count()} if already_exists else observation.get
    return ObservedResult(result_df, metrics.pop("_rows"), metrics)
