"""A persisted table of activity per user-seller pair, updated incrementally by batch."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    first,
    last,
    lit,
    nullif,
    size,
)

from secondsale.functions.actions import ACTION_COUNTS, is_action, sum_columns
from secondsale.functions.days import collect_distinct_days
from secondsale.operators.joins import semi_join, bloom_prefilter
from secondsale.schema import CLICK, INITIAL_BATCH, PAIR_KEY, PURCHASE
from secondsale.sources.folder import Folder
from secondsale.sources.keyed_table import KeyedTable
from secondsale.sources.versions import batch_numbers

COUNTS = [f"pair_{name}" for name in ACTION_COUNTS]
DAY_COUNTS = {"pair_click_days": CLICK, "pair_buy_days": PURCHASE}
LATEST_COLUMNS = ["last_batch", "last_day"]


@dataclass(frozen=True)
class PairActivityTable:
    """Activity aggregates per pair, including its sets of active days, whose size is bounded by the calendar.

    Storing the sets lets a merge tell whether a late-arriving row adds a distinct day without rescanning the log.
    """

    folder: Folder

    def merge(
        self,
        log: DataFrame,
        batch_no: int = INITIAL_BATCH,
        pairs: DataFrame | None = None,
    ) -> bool:
        """Merge one batch of log rows, restricted to ``pairs`` if given. Return False if it was already merged."""
        if pairs is not None:
            log = bloom_prefilter(log, pairs, PAIR_KEY)
        deltas = log.groupBy(*PAIR_KEY).agg(
            *[
                count_if(is_action(code)).alias(name)
                for name, code in zip(COUNTS, ACTION_COUNTS.values())
            ],
            *_days_with_counts(
                {
                    name: collect_distinct_days(is_action(code))
                    for name, code in DAY_COUNTS.items()
                }
            ),
            lit(batch_no).alias("last_batch"),
            F.max("time_stamp").alias("last_day"),
        )
        # A pair has at most two rows during the merge: the stored row and its delta.
        merged_days = {
            name: array_union(first(f"{name}_seen"), last(f"{name}_seen"))
            for name in DAY_COUNTS
        }
        merge_aggs = [
            *sum_columns(COUNTS),
            *_days_with_counts(merged_days),
            *[F.max(name).alias(name) for name in LATEST_COLUMNS],
        ]
        filtered_deltas = (
            deltas if pairs is None else semi_join(deltas, pairs, PAIR_KEY)
        )
        return KeyedTable(self.folder, PAIR_KEY).merge(
            filtered_deltas, [batch_no], merge_aggs
        )

    def merge_batches(self, batches: DataFrame) -> list[int]:
        """Merge batches in ascending ``batch_no`` order and return the newly merged batch numbers."""
        batch_nos = batch_numbers(batches)
        return [
            batch_no
            for batch_no in batch_nos
            if self.merge(batches.filter(col("batch_no") == batch_no), batch_no)
        ]

    def read(self) -> DataFrame:
        """Return each pair's action and distinct-day counts, last active day, and last incremental batch to update it."""
        stored = KeyedTable(self.folder, PAIR_KEY).read()
        last_batch = nullif("last_batch", lit(INITIAL_BATCH)).alias("last_batch")
        return stored.select(*PAIR_KEY, *COUNTS, *DAY_COUNTS, last_batch, "last_day")


def _days_with_counts(day_sets: Mapping[str, Column]) -> Iterator[Column]:
    for name, days in day_sets.items():
        yield days.alias(f"{name}_seen")
        yield size(days).cast("long").alias(name)
