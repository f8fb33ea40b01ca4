"""The activity log bucketed by user, category or seller for fast key lookups.

Partitioning by key value would create millions of small files. Instead, keys are hashed into a bounded
number of bucket folders and sorted within each file. A lookup reads one bucket and skips the
Parquet row groups whose range excludes the key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from secondsale.functions.actions import is_purchase
from secondsale.schema import BATCH_SCHEMA, INITIAL_BATCH, LOG_COLUMNS
from secondsale.session import MAX_ROWS_PER_TASK, map_concurrently
from secondsale.sources.folder import Folder
from secondsale.sources.literal import literal_table
from secondsale.sources.versions import (
    Version,
    batch_numbers,
    latest_version,
    next_version,
)

SPLIT_KEYS = ("user_id", "cat_id", "seller_id")
ROWS_PER_BUCKET = 50_000_000
MIN_BUCKETS, MAX_BUCKETS = 16, 16_384
ROWS, LAYOUT = "rows", "layout"


def choose_bucket_count(n_rows: int) -> int:
    return min(max(math.ceil(n_rows / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS)


@dataclass(frozen=True)
class LogStore:
    """A copy of the log, bucketed by ``key``. Batch appends are atomic and idempotent."""

    folder: Folder
    key: str
    n_buckets: int

    @classmethod
    def open(cls, folder: Folder) -> LogStore:
        version = latest_version(folder)
        return cls(folder, **(folder / LAYOUT).require_record(str(version.base)))

    def replace(self, log: DataFrame) -> None:
        """Overwrite the store with ``log`` as its only batch. Existing data stays readable until the commit."""
        with next_version(
            latest_version(self.folder).emptied(), [INITIAL_BATCH]
        ) as pending:
            self._write(pending, log.withColumn("batch_no", lit(INITIAL_BATCH)))

    def append(
        self,
        log: DataFrame,
        batch_no: int,
        alongside: Mapping[str, DataFrame] | None = None,
    ) -> bool:
        """Append a batch without rewriting existing rows; return False if it was already appended.

        ``alongside`` holds auxiliary tables, keyed by name, to append in the same commit.
        """
        current = self._checked_version()
        if batch_no in current.batches:
            return False
        with next_version(current, [batch_no]) as pending:
            self._write(pending, log.withColumn("batch_no", lit(batch_no)))
            for table, df in (alongside or {}).items():
                pending.write(table, df)
        return True

    def append_batches(self, batches: DataFrame) -> list[int]:
        """Append batches in ascending ``batch_no`` order and return the newly appended batch numbers."""
        incoming = batch_numbers(batches)
        return [
            number
            for number in incoming
            if self.append(batches.filter(col("batch_no") == number), number)
        ]

    def compact(
        self, n_buckets: int | None = None, alongside: Sequence[str] = ()
    ) -> LogStore:
        """Compact the appended files, optionally changing the bucket count, and return the resulting store.

        ``alongside`` names the auxiliary tables appended with the batches that should be retained.
        """
        current = latest_version(self.folder)
        compacted = LogStore(self.folder, self.key, n_buckets or self.n_buckets)
        with next_version(current, [], replace=True) as pending:
            compacted._write(pending, self.read())
            for table in alongside:
                pending.write(table, self.read_alongside(table))
        return compacted

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_no``."""
        current = latest_version(self.folder)
        return _read_log_rows(current, current.parts(ROWS))

    def read_alongside(self, table: str) -> DataFrame:
        """Read an auxiliary table from the batches that included it."""
        current = latest_version(self.folder)
        return current.read_parts(
            table, filter(Folder.exists, current.parts(table))
        ).drop("version")

    def rows_of(self, value: int) -> DataFrame:
        """Look up the log rows for one key value, without listing files in other buckets."""
        current = self._checked_version()
        lookup_key = lit(value).cast("long")
        bucket = (
            self.folder.spark.range(1, numPartitions=1)
            .select(self._bucket(lookup_key))
            .first()[0]
        )
        folders = [part / f"bucket={bucket}" for part in current.parts(ROWS)]
        bucket_rows = _read_log_rows(current, list(filter(Folder.exists, folders)))
        return bucket_rows.filter(col(self.key) == lookup_key).drop("batch_no")

    def _checked_version(self) -> Version:
        current = latest_version(self.folder)
        if current.n_parts and (existing := LogStore.open(self.folder)) != self:
            raise ValueError(
                f"{self.folder.path} is stored by {existing.key} in {existing.n_buckets} buckets"
            )
        return current

    def _bucket(self, value: Column) -> Column:
        return pmod(xxhash64(value), lit(self.n_buckets)).cast("int")

    def _write(self, pending: Version, df: DataFrame) -> None:
        if pending.n_parts == 1:
            (self.folder / LAYOUT).write_record(
                str(pending.base), {"key": self.key, "n_buckets": self.n_buckets}
            )
        bucketed = df.to(BATCH_SCHEMA).withColumn("bucket", self._bucket(col(self.key)))
        if (n_tasks := math.ceil(df.count() / MAX_ROWS_PER_TASK)) > 1:
            # Spark would size tasks by compressed bytes, but sorting needs at least ten times that in memory.
            # Split hot keys by row hash, and duplicate rows by source partition.
            out = bucketed.withColumn("source", spark_partition_id())
            out = out.repartitionByRange(
                n_tasks, "bucket", self.key, F.hash(*LOG_COLUMNS), "source"
            ).drop("source")
        else:
            # Unlike repartition, rebalance lets Spark split a skewed bucket across tasks.
            out = bucketed.hint("rebalance", "bucket")
        pending.write(ROWS, out.sortWithinPartitions("bucket", self.key), ["bucket"])


def _read_log_rows(version: Version, folders: list[Folder]) -> DataFrame:
    if not folders:
        return literal_table(version.root.spark, [], BATCH_SCHEMA)
    return version.read_parts(ROWS, folders, BATCH_SCHEMA).select(*BATCH_SCHEMA.names)


def split_log(
    log: DataFrame, output: Folder, n_buckets: int | None = None
) -> dict[str, LogStore]:
    """Write the log bucketed by user, by category and by seller to ``<output>/by_<key>``, overwriting old copies."""
    n_buckets = n_buckets or choose_bucket_count(log.count())
    stores = {key: LogStore(output / f"by_{key}", key, n_buckets) for key in SPLIT_KEYS}
    map_concurrently(output.spark, lambda store: store.replace(log), stores.values())
    return stores


def counts_by_key(store: LogStore) -> DataFrame:
    """Count rows, distinct rows, purchases and null brands per key value, for reconciliation."""
    n_copies = col("copies")
    return (
        store.read()
        .groupBy(*LOG_COLUMNS)
        .agg(count("*").alias("copies"))
        .groupBy(lit(store.key).alias("split_key"), col(store.key).alias("key_value"))
        .agg(
            F.sum(n_copies).alias("n_rows"),
            count("*").alias("n_distinct_rows"),
            F.sum(when(is_purchase(), n_copies).otherwise(0)).alias("n_purchases"),
            F.sum(when(col("brand_id").isNull(), n_copies).otherwise(0)).alias(
                "n_null_brands"
            ),
        )
    )


def counts_by_day(store: LogStore) -> DataFrame:
    """Count rows, appended rows and purchases per key value and day, to trace late-arriving data."""
    return (
        store.read()
        .groupBy(store.key, "time_stamp")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("batch_no") != INITIAL_BATCH).alias("n_appended"),
            count_if(is_purchase()).alias("n_purchases"),
        )
    )


def counts_by_action(store: LogStore) -> DataFrame:
    """Count rows, distinct users and null brands per key value and action type."""
    return (
        store.read()
        .groupBy(store.key, "action_type")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("user_id").alias("n_users"),
            count_if(col("brand_id").isNull()).alias("n_null_brands"),
        )
    )
