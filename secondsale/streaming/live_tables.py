"""Exact counts per seller, per user, and per category and day, updated incrementally from a stream of actions."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from secondsale.functions.actions import (
    ACTION_COUNTS,
    action_flags,
    is_purchase,
    indicator,
    sum_columns,
)
from secondsale.sources.folder import Folder
from secondsale.sources.keyed_table import KeyedTable
from secondsale.sources.scratch import temporary_folder
from secondsale.streaming.changes import (
    PURCHASE_MOMENTS,
    has_multiple_purchase_days,
    upsert_totals,
    day_moments,
)
from secondsale.streaming.runner import CHECKPOINT, start

# Detail-level sums are tied to micro-batch IDs, so they are stored under the checkpoint.
DETAILS = "details"


@dataclass(frozen=True)
class LiveTable:
    """An incrementally maintained table of counts, rolled up from the finer-grained ``details`` keys.

    ``contributions`` maps log rows to keys, details and amounts. ``measures`` defines what one detail key
    contributes to each count, given its summed amounts. Each micro-batch applies the delta between its keys'
    new and previous contributions. It scans the stored sums, but shuffles little beyond those for its own keys.
    """

    keys: Sequence[str]
    details: Sequence[str]
    amounts: Sequence[str]
    contributions: Callable[[DataFrame], DataFrame]
    measures: Callable[[], Mapping[str, Column]]

    def start(
        self, log_df: DataFrame, output: Folder, available_now: bool = False
    ) -> StreamingQuery:
        """Start a stream that idempotently upserts each micro-batch's changed rows into ``output``."""
        if (output / CHECKPOINT / "state").exists():
            raise ValueError(
                f"{output.path} keeps its sums in a state store; stream the log into a new folder"
            )
        detail_keys = [*self.keys, *self.details]
        measures = self.measures()
        contributions_df = self.contributions(log_df).select(
            *detail_keys, *self.amounts
        )
        delta_exprs = [
            F.sum(col("sign") * measure).alias(name)
            for name, measure in measures.items()
        ]

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            totals_df = upsert_totals(
                batch_df,
                batch_id,
                detail_keys,
                self.amounts,
                output / CHECKPOINT / DETAILS,
            )
            with temporary_folder(output.spark) as temp_folder:
                changes_df = temp_folder.save(
                    "changes", totals_df.groupBy(*self.keys).agg(*delta_exprs)
                )
                KeyedTable(output, self.keys).merge_stored(
                    changes_df, [batch_id], sum_columns(measures)
                )

        return start(
            contributions_df.writeStream.foreachBatch(upsert_batch),
            output,
            available_now,
        )

    def read(self, output: Folder) -> DataFrame:
        return KeyedTable(output, self.keys).read()


def _with_amounts(log_df: DataFrame) -> DataFrame:
    return log_df.select("*", lit(1).alias("actions"), *action_flags(), *day_moments())


def _expand_detail_keys(
    log_df: DataFrame, action_key: str, purchase_key: str
) -> DataFrame:
    """Key every row by ``action_key`` and add a copy of each purchase keyed by ``purchase_key``, nulling the unused key."""
    is_copy = col("again")
    return (
        _with_amounts(log_df)
        .withColumn(
            "again",
            explode(when(is_purchase(), lit([False, True])).otherwise(lit([False]))),
        )
        .withColumns(
            {
                action_key: when(~is_copy, col(action_key)),
                purchase_key: when(is_copy, col(purchase_key)),
            }
        )
    )


def _amount_for_detail(detail_col: str, amount: Column) -> Column:
    return when(col(detail_col).isNotNull(), amount).otherwise(0)


def _one_if_positive(amount_col: str) -> Column:
    return indicator(col(amount_col) > 0)


SELLER_STATS = LiveTable(
    keys=["seller_id"],
    details=["buyer"],
    amounts=[*PURCHASE_MOMENTS, "favs", "carts"],
    contributions=lambda log_df: _with_amounts(log_df).withColumn(
        "buyer", when(is_purchase(), col("user_id"))
    ),
    measures=lambda: {
        "seller_sales": col("buys"),
        "seller_buyers": _one_if_positive("buys"),
        "seller_repeat_buyers": indicator(has_multiple_purchase_days()),
        "seller_favs": col("favs"),
        "seller_carts": col("carts"),
    },
)

USER_ACTIVITY = LiveTable(
    keys=["user_id"],
    details=["time_stamp", "seller_id"],
    amounts=[*PURCHASE_MOMENTS, "favs", "carts", "clicks"],
    contributions=lambda log_df: _expand_detail_keys(log_df, "time_stamp", "seller_id"),
    measures=lambda: {
        "user_buy_days": _amount_for_detail("time_stamp", _one_if_positive("buys")),
        "user_repeat_sellers": _amount_for_detail(
            "seller_id", indicator(has_multiple_purchase_days())
        ),
        **{
            f"user_{name}": _amount_for_detail("time_stamp", col(name))
            for name in ("buys", "favs", "carts")
        },
        "user_click_days": _amount_for_detail("time_stamp", _one_if_positive("clicks")),
    },
)

CATEGORY_DAILY_ACTIVITY = LiveTable(
    keys=["cat_id", "time_stamp"],
    details=["seller_id", "user_id"],
    amounts=["actions", *ACTION_COUNTS],
    contributions=lambda log_df: _expand_detail_keys(log_df, "seller_id", "user_id"),
    measures=lambda: {
        **{
            f"n_{name}": _amount_for_detail("seller_id", col(name))
            for name in ACTION_COUNTS
        },
        "n_sellers": _amount_for_detail("seller_id", _one_if_positive("actions")),
        "n_buyers": _amount_for_detail("user_id", _one_if_positive("buys")),
    },
)
