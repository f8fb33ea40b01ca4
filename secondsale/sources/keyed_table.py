"""A merge-on-read table with one row per key that supports batch upserts.

Keys are hashed into buckets and sorted within each file. Each bucket consists of a base version (its last
full write) and later delta versions, all listed in the commit record. A merge reads only the buckets that
its keys hash to, and writes only the changed rows.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by, pmod
from pyspark.sql.types import StructType

from secondsale.operators.joins import bloom_prefilter
from secondsale.sources.folder import Folder
from secondsale.sources.literal import literal_table
from secondsale.sources.scratch import temporary_folder
from secondsale.sources.versions import Version, latest_version, next_version

ROWS = "rows"


@dataclass(frozen=True)
class KeyedTable:
    """A hash-bucketed table that compacts a bucket once reading it would span more than ``max_parts`` versions.

    The first batch determines the bucket count. If compaction finds that buckets have grown to twice
    ``rows_per_bucket``, the whole table is rebucketed.
    """

    folder: Folder
    keys: Sequence[str]
    max_parts: int = 16
    rows_per_bucket: int = 2_000_000

    @property
    def batches(self) -> frozenset[int]:
        """The batch numbers merged so far."""
        return latest_version(self.folder).batches

    def read(self) -> DataFrame:
        version = latest_version(self.folder).committed()
        return self._current_rows(version, range(len(version.layout["buckets"])))

    def merge(
        self, changes: DataFrame, batches: Collection[int], agg_exprs: Sequence[Column]
    ) -> bool:
        """Upsert the changes; return False if the batches were already merged.

        ``changes`` has the table's columns and one row per key. ``agg_exprs`` holds one aggregate per
        value column, which combines a key's existing row with its incoming row.
        """
        if self.batches.issuperset(batches):
            return False
        with temporary_folder(self.folder.spark) as staging_dir:
            return self.merge_stored(
                staging_dir.save("changes", changes), batches, agg_exprs
            )

    def merge_stored(
        self, changes: DataFrame, batches: Collection[int], agg_exprs: Sequence[Column]
    ) -> bool:
        """Like ``merge``, for changes already materialized to files, which are cheap to count and to reread."""
        current = latest_version(self.folder)
        if current.batches.issuperset(batches):
            return False
        if already_merged := current.batches.intersection(batches):
            raise ValueError(
                f"The changes mix new batches with the merged batches {sorted(already_merged)}"
            )

        parts = current.layout.get("buckets") or [[]] * self._buckets_for(
            changes.count()
        )
        affected = self._buckets_of(changes, len(parts))
        merged = (
            self._combined(current, affected, changes, agg_exprs)
            if current.n_parts
            else changes
        )
        if to_compact := {
            bucket for bucket in affected if len(parts[bucket]) >= self.max_parts
        }:
            estimated_rows = (
                self._current_rows(current, to_compact).count()
                * len(parts)
                // len(to_compact)
            )
            needs_rebucketing = estimated_rows >= 2 * self.rows_per_bucket * len(parts)
            rows_to_rewrite = self._current_rows(
                current, range(len(parts)) if needs_rebucketing else to_compact
            )
            merged = merged.unionByName(
                rows_to_rewrite.join(changes, list(self.keys), "left_anti")
            )
            parts = [
                [] if bucket in to_compact else versions
                for bucket, versions in enumerate(parts)
            ]
            if needs_rebucketing:
                parts = [[]] * self._buckets_for(estimated_rows)
                affected = self._buckets_of(merged, len(parts))

        with next_version(current, batches) as pending:
            self._write(pending, merged, len(parts))
            pending.layout["schema"] = changes.schema.jsonValue()
            pending.layout["buckets"] = [
                [*versions, pending.number] if bucket in affected else versions
                for bucket, versions in enumerate(parts)
            ]
        return True

    def _buckets_for(self, n_rows: int) -> int:
        return max(1, math.ceil(n_rows / self.rows_per_bucket))

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(F.hash(*self.keys), lit(n_buckets))

    def _buckets_of(self, df: DataFrame, n_buckets: int) -> set[int]:
        return (
            {0}
            if n_buckets == 1
            else {
                row[0]
                for row in df.select(self._bucket(n_buckets)).distinct().collect()
            }
        )

    def _write(self, pending: Version, df: DataFrame, n_buckets: int) -> None:
        if n_buckets == 1:
            pending.write(ROWS, df.sortWithinPartitions(*self.keys))
        else:
            bucketed = df.withColumn("bucket", self._bucket(n_buckets)).hint(
                "rebalance", "bucket"
            )
            pending.write(
                ROWS, bucketed.sortWithinPartitions("bucket", *self.keys), ["bucket"]
            )

    def _combined(
        self,
        version: Version,
        buckets: Collection[int],
        changes: DataFrame,
        agg_exprs: Sequence[Column],
    ) -> DataFrame:
        """Return the merged row for each changed key. Rows for other keys are filtered out before any shuffle."""
        existing = self._stored(version, buckets, slice(None))
        if len(buckets) > 1:
            existing = bloom_prefilter(existing, changes, self.keys)
        matched = self._newest(existing.join(changes, list(self.keys), "left_semi"))
        return matched.unionByName(changes).groupBy(*self.keys).agg(*agg_exprs)

    def _current_rows(self, version: Version, buckets: Collection[int]) -> DataFrame:
        """Apply the deltas to the base rows. Base rows aren't shuffled as long as the deltas contain few keys."""
        base = self._stored(version, buckets, slice(1)).drop("version")
        if all(len(version.layout["buckets"][bucket]) < 2 for bucket in buckets):
            return base
        deltas = self._stored(version, buckets, slice(1, None))
        return self._newest(deltas).unionByName(
            base.join(deltas, list(self.keys), "left_anti")
        )

    def _stored(
        self, version: Version, buckets: Collection[int], version_slice: slice
    ) -> DataFrame:
        parts = version.layout["buckets"]
        schema = StructType.fromJson(version.layout["schema"]).add("version", "integer")
        folders = [
            self.folder
            / ROWS
            / (
                f"version={number}/bucket={bucket}"
                if len(parts) > 1
                else f"version={number}"
            )
            for bucket in buckets
            for number in parts[bucket][version_slice]
        ]
        if not folders:
            return literal_table(self.folder.spark, [], schema)
        return version.read_parts(ROWS, folders, schema).drop("bucket")

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [
            name for name in df.columns if name not in (*self.keys, "version")
        ]
        return df.groupBy(*self.keys).agg(
            *[max_by(name, "version").alias(name) for name in value_columns]
        )
