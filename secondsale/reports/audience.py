"""Approximate distinct counts of users and sellers, using HyperLogLog sketches.

Only sketches are shuffled, never the ids. A sketch is nearly exact for small sets, takes at most
16 KB, and has a standard error below 1%.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from secondsale.functions.actions import is_purchase
from secondsale.functions.days import month_of
from secondsale.schema import INITIAL_BATCH
from secondsale.sources.folder import Folder
from secondsale.sources.keyed_table import KeyedTable
from secondsale.sources.versions import batch_numbers

LOG2_REGISTERS = 14


def _hll_sketch(column: Column | str) -> Column:
    return hll_sketch_agg(column, LOG2_REGISTERS)


def _sketch_merge_aggs() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        *[hll_union_agg(name).alias(name) for name in ("users", "sellers")],
    ]


def seller_audience(log: DataFrame) -> DataFrame:
    """Return each seller's exact sales count and approximate distinct visitor and buyer counts."""
    return log.groupBy("seller_id").agg(
        count_if(is_purchase()).alias("seller_sales"),
        hll_sketch_estimate(_hll_sketch("user_id")).alias("approx_visitors"),
        hll_sketch_estimate(_hll_sketch(when(is_purchase(), col("user_id")))).alias(
            "approx_buyers"
        ),
    )


@dataclass(frozen=True)
class CategoryReach:
    """Persisted sketches per category and month, which can be merged to estimate reach over any month range."""

    folder: Folder

    def add_log(self, log: DataFrame) -> None:
        """Ingest the initial log, unless it was already ingested."""
        self._merge(log, [INITIAL_BATCH])

    def add_batches(self, batches: DataFrame) -> None:
        """Ingest the rows of every new ``batch_no``. Late-arriving rows are assigned to their event month."""
        new_batch_nos = sorted(set(batch_numbers(batches)) - self._table.batches)
        self._merge(batches.filter(col("batch_no").isin(new_batch_nos)), new_batch_nos)

    def estimates(self) -> DataFrame:
        """Return row counts and approximate users and sellers per category and ``period`` (each month and ``all``)."""
        periods = array(col("month").cast("string"), lit("all"))
        return self._estimated(
            self._table.read().withColumn("period", explode(periods))
        )

    def estimates_between(self, first_month: int, last_month: int) -> DataFrame:
        """Return the same metrics as ``estimates`` for one inclusive range of months."""
        sketches = self._table.read().filter(
            col("month").between(first_month, last_month)
        )
        return self._estimated(
            sketches.withColumn("period", lit(f"{first_month}-{last_month}"))
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.folder, ["cat_id", "month"])

    def _merge(self, log: DataFrame, batch_nos: list[int]) -> None:
        sketches = log.groupBy("cat_id", month_of().alias("month")).agg(
            count("*").alias("n_rows"),
            _hll_sketch("user_id").alias("users"),
            _hll_sketch("seller_id").alias("sellers"),
        )
        self._table.merge(sketches, batch_nos, _sketch_merge_aggs())

    @staticmethod
    def _estimated(sketches: DataFrame) -> DataFrame:
        return (
            sketches.groupBy("cat_id", "period")
            .agg(*_sketch_merge_aggs())
            .withColumns(
                {
                    f"approx_{name}": hll_sketch_estimate(name)
                    for name in ("users", "sellers")
                }
            )
            .drop("users", "sellers")
        )
