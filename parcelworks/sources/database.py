"""Parallel reads from a relational database over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_FETCH_SIZE = 10_000
_ENV_VAR_PREFIX = "PARCELWORKS_JDBC_"


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and credentials are excluded from ``repr``.

    ``options`` are passed to Spark's JDBC source, and ``connections`` is the number of partitions
    used to read a large table in parallel.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(cls, url: str | None = None) -> Database:
        """Load the settings from ``PARCELWORKS_JDBC_*`` environment variables.

        ``URL`` is required unless ``url`` is given. ``USER``, ``PASSWORD`` and ``CONNECTIONS`` are
        optional.
        """
        settings = {
            name.removeprefix(_ENV_VAR_PREFIX).lower(): value
            for name, value in os.environ.items()
            if name.startswith(_ENV_VAR_PREFIX)
        }
        if not (url or "url" in settings):
            raise ValueError(
                f"Set {_ENV_VAR_PREFIX}URL to the JDBC address of the source database"
            )
        credentials = {
            name: settings[name] for name in ("user", "password") if name in settings
        }
        return cls(
            url or settings["url"],
            credentials,
            int(settings.get("connections", cls.connections)),
        )

    def read(
        self, spark: SparkSession, table: str, slice_by: str | None = None
    ) -> DataFrame:
        """Read a table, range-partitioned on the integer column ``slice_by`` if given.

        Filters and projections on the result are pushed down to the database.
        """
        reader = self._reader(spark).option("dbtable", table)
        if slice_by is not None:
            lower_bound, upper_bound = self._bounds(spark, table, slice_by)
            if lower_bound is not None:
                reader = reader.options(
                    partitionColumn=slice_by,
                    lowerBound=int(lower_bound),
                    upperBound=int(upper_bound),
                    numPartitions=self.connections,
                )
        return reader.load()

    def _bounds(
        self, spark: SparkSession, table: str, column: str
    ) -> tuple[int | None, int | None]:
        quote_char = "`" if self.url.startswith(("jdbc:mysql", "jdbc:mariadb")) else '"'
        quoted_column = f"{quote_char}{column}{quote_char}"
        query = f"SELECT MIN({quoted_column}) AS low_key, MAX({quoted_column}) AS high_key FROM {table}"
        lower_bound, upper_bound = (
            self._reader(spark).option("query", query).load().first()
        )
        return lower_bound, upper_bound

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        jdbc_options = {"fetchsize": _FETCH_SIZE, **self.options, "url": self.url}
        return spark.read.format("jdbc").options(**jdbc_options)


def resolve_database(source: Database | str) -> Database | None:
    """Resolve ``source`` to a `Database`, or return None if it is a directory path."""
    if isinstance(source, Database):
        return source
    return (
        Database.from_environment(source) if str(source).startswith("jdbc:") else None
    )
