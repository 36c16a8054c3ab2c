"""Shared streaming utilities: deduplication and exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from parcelworks.functions.sqltext import column
from parcelworks.operators.latest import upsert_latest
from parcelworks.session import run_concurrently
from parcelworks.sources.folders import Folder
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.ranged import RangedTable
from parcelworks.sources.scratch import materialize, scratch_scope
from parcelworks.sources.stored import StoredTable


class CheckpointMismatchError(ValueError):
    """Raised when a stream's table is out of sync with its checkpoint."""


@dataclass(frozen=True)
class StreamedTable:
    """A table updated by a stream, stored in ``folder`` alongside the stream's checkpoint.

    The stream processes all available data and stops or, given a trigger interval ``every``, runs
    until it is stopped. Writes are versioned by batch number, so replaying a batch after a failure
    is idempotent. The stream fails to start if its table, ledger and checkpoint are out of sync.

    If ``once_per`` is set, rows are deduplicated on that integer column, keeping the first
    occurrence. Rows that share a key are assumed to be identical. Duplicates can arrive arbitrarily
    late, so a watermark could never safely evict a key. Seen keys are instead tracked in a Parquet
    ledger, where each batch reads and rewrites only the key ranges it touches.
    """

    stream: DataFrame
    folder: str
    every: str | None = None
    once_per: str | None = None

    def append(self, transform: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Append each transformed batch and return the full table."""
        table = StoredTable(self.stream.sparkSession, f"{self.folder}/table")
        self._run(
            table, lambda batch_df, number: table.write(transform(batch_df), number)
        )
        return table.read_all()

    def fold(
        self, update_state: Callable[[DataFrame | None, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite a small table with ``update_state(state_df, batch_df)`` for each batch, and return it."""
        table = StoredTable(self.stream.sparkSession, f"{self.folder}/table")
        self._run(
            table,
            lambda batch_df, number: table.replace(
                update_state(table.read_if_stored(), batch_df), number
            ),
        )
        return table.read()

    def keep_latest(
        self,
        transform: Callable[[DataFrame], DataFrame],
        key: str,
        order_by: Sequence[str],
    ) -> DataFrame:
        """Upsert each transformed batch, keeping the latest row per key, and return the table."""
        table = RangedTable(self.stream.sparkSession, f"{self.folder}/table", key)
        self._run(
            table,
            lambda batch_df, number: upsert_latest(
                table, transform(batch_df), order_by, number
            ),
        )
        return table.read()

    def _run(
        self,
        table: StoredTable | RangedTable,
        write_batch: Callable[[DataFrame, int], None],
    ) -> None:
        spark = self.stream.sparkSession
        writers = {table: scratch_scope()(write_batch)}
        if self.once_per:
            ledger = RangedTable(spark, f"{self.folder}/ledger", self.once_per)
            writers[ledger] = partial(_record_seen_keys, ledger)
        for target in writers:
            self._require_in_step(target)

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            number = batch_id + 1
            if pending_writes := [
                write
                for target, write in writers.items()
                if target.last_number() != number
            ]:
                rows = (
                    _deduplicate_batch(ledger, batch_df, number)
                    if self.once_per
                    else batch_df
                )
                run_concurrently(
                    spark, [partial(write, rows, number) for write in pending_writes]
                )

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        query = (
            self.stream.writeStream.option(
                "checkpointLocation", f"{self.folder}/checkpoint"
            )
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        # Version 0 is reserved for the empty table of a stream that has not received any data yet.
        if table.last_number() is None:
            write_batch(create_local_df(spark, [], self.stream.schema.toDDL()), 0)

    def _require_in_step(self, table: StoredTable | RangedTable) -> None:
        """Validate that the table has every batch the checkpoint has committed, and none it has not started."""
        logs = (
            Folder(table.spark, f"{self.folder}/checkpoint/{log}").names()
            for log in ("commits", "offsets")
        )
        committed, started = (
            max((int(name) + 1 for name in names if name.isdigit()), default=0)
            for names in logs
        )
        table_version = table.last_number() or 0
        if not committed <= table_version <= started:
            raise CheckpointMismatchError(
                f"{table.path} holds {table_version} batches, but its checkpoint knows of {committed};"
                " restore them together, or start over in a new folder"
            )


def _deduplicate_batch(
    ledger: RangedTable, batch_df: DataFrame, number: int
) -> DataFrame:
    """Return the batch's distinct rows, excluding keys seen in earlier batches."""
    distinct_df = materialize(batch_df.distinct())
    if ledger.last_number() is None:
        return distinct_df
    # Semi-joining the ledger to the batch first lets Spark broadcast a small batch, whereas a
    # direct anti-join would shuffle the ledger's files.
    seen_df = (
        ledger.read_near(distinct_df)
        .filter(col("batch") < number)
        .join(distinct_df, ledger.key, "left_semi")
    )
    return materialize(
        distinct_df.join(seen_df, ledger.key, "left_anti").select(
            *map(column, batch_df.columns)
        )
    )


def _record_seen_keys(ledger: RangedTable, rows: DataFrame, number: int) -> None:
    ledger.merge(
        rows.select(column(ledger.key), lit(number).alias("batch")),
        lambda keys_df: keys_df,
        number,
    )
