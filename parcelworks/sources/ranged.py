"""A table range-partitioned by key, so that a merge's cost scales with the key ranges it touches."""

from __future__ import annotations

import itertools
import logging
import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from parcelworks.functions.sqltext import column
from parcelworks.sources.folders import OwnedFolder
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import cached
from parcelworks.sources.stored import StoredTable

_log = logging.getLogger(__name__)

FILE_ROWS = 2_000_000

_NULL_KEY = -(2**63)
_MANIFEST_SCHEMA = "columns string, names array<string>, lows array<bigint>, highs array<bigint>, sizes array<bigint>"


class _DataFile(NamedTuple):
    name: str
    low: int
    high: int
    rows: int


class RangedTable:
    """Parquet files sorted by an integer key, with versioned manifests of the files and their key ranges.

    Data files are immutable. A merge writes new files for the affected key ranges and commits by
    writing its manifest, so an interrupted merge leaves the last committed version intact.
    Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, file_rows: int | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.key = key
        self._file_rows = file_rows or FILE_ROWS
        self._manifests = StoredTable(spark, self.path)
        self._own_folders: dict[str, OwnedFolder] = {}

    def last_number(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        return self._manifests.last_number()

    def read(self) -> DataFrame:
        """Read all rows of the latest committed version."""
        return self._load(*self._manifest())

    def read_near(self, keys_df: DataFrame) -> DataFrame:
        """Read only the files whose key range covers a key in ``keys_df``."""
        columns, files = self._manifest()
        return self._load(columns, self._touched(files, keys_df))

    def merge(
        self,
        source_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Rewrite the affected files by applying ``merge_fn`` to the union of their rows and ``source_df``.

        ``merge_fn`` must process each key independently. The smallest files are compacted in the
        same pass, so that frequent small merges don't accumulate small files.
        """
        columns, files = (
            self._manifest()
            if self._manifests.exists()
            else (source_df.schema.toDDL(), [])
        )
        small_files = self._undersized(files)
        files_to_rewrite = small_files + self._touched(
            sorted(set(files) - set(small_files)), source_df
        )
        _log.info(
            "Merging a load into %d of the %d files of %s",
            len(files_to_rewrite),
            len(files),
            self.path,
        )
        combined_df = (
            self._load(columns, files_to_rewrite).unionByName(source_df)
            if files_to_rewrite
            else source_df
        )
        current_files = sorted(set(files) - set(files_to_rewrite)) + self._write(
            merge_fn(combined_df)
        )
        file_metadata = [
            [file[field] for file in current_files]
            for field in range(len(_DataFile._fields))
        ]
        self._manifests.replace(
            create_local_df(self.spark, [(columns, *file_metadata)], _MANIFEST_SCHEMA),
            version,
        )

        # Retain the previous version's files for readers that are still using it.
        referenced_folders = {
            file.name.partition("/")[0] for file in (*files, *current_files)
        }
        for name in self._own_folders.keys() - referenced_folders:
            self._own_folders.pop(name).remove()

    def _manifest(self) -> tuple[str, list[_DataFile]]:
        columns, *file_metadata = self._manifests.read().first()
        return columns, list(map(_DataFile, *file_metadata))

    def _load(self, columns: str, files: Sequence[_DataFile]) -> DataFrame:
        return self.spark.read.schema(columns).parquet(
            *(f"{self.path}/{file.name}" for file in files)
        )

    def _undersized(self, files: Sequence[_DataFile]) -> list[_DataFile]:
        """Select files under a quarter of the target row count, smallest first, up to that count in total."""
        small_files = sorted(
            (file for file in files if 4 * file.rows < self._file_rows),
            key=lambda file: file.rows,
        )
        cumulative_rows = itertools.accumulate(file.rows for file in small_files)
        return [
            file
            for file, total in zip(small_files, cumulative_rows)
            if total <= self._file_rows
        ]

    def _touched(
        self, files: Sequence[_DataFile], keys_df: DataFrame
    ) -> list[_DataFile]:
        if not files:
            return []
        min_keys, max_keys = np.array([(file.low, file.high) for file in files]).T

        def find_matching_files(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            has_match = np.zeros(len(min_keys), bool)
            for batch in batches:
                keys = np.sort(batch.column(0).to_numpy())
                has_match |= keys.searchsorted(min_keys) < keys.searchsorted(
                    max_keys, "right"
                )
            yield pa.record_batch({"file": np.flatnonzero(has_match)})

        indices = (
            keys_df.select(self._sort_key())
            .mapInArrow(find_matching_files, "file bigint")
            .distinct()
            .collect()
        )
        return [files[index] for (index,) in sorted(indices)]

    def _write(self, rows: DataFrame) -> list[_DataFile]:
        name = f"files-{uuid.uuid4().hex}"
        key = self._sort_key()
        folder = self._own_folders[name] = OwnedFolder(
            self.spark, f"{self.path}/{name}"
        )
        with cached(rows):
            num_files = max(1, math.ceil(rows.count() / self._file_rows))
            rows.repartitionByRange(num_files, key).sortWithinPartitions(
                key
            ).write.mode("append").parquet(folder.path)
        written_df = self.spark.read.schema(rows.schema).parquet(folder.path)
        file_stats = (
            written_df.groupBy("_metadata.file_name")
            .agg(F.min(key), F.max(key), count("*"))
            .collect()
        )
        return [
            _DataFile(f"{name}/{file_name}", *stats) for file_name, *stats in file_stats
        ]

    def _sort_key(self) -> Column:
        return coalesce(column(self.key).cast("bigint"), lit(_NULL_KEY))
