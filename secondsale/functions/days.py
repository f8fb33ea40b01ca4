"""Expressions for counting distinct days without sorting or collecting them.

A set of days is encoded as 64-bit masks, one per block of 64 consecutive day numbers. Masks are merged
with ``bit_or``, which Spark partially aggregates in a fixed-size buffer before the shuffle. The
distinct day count is the number of set bits, which is exact for any integer day.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_set,
    expr,
    floor,
    shiftright,
    when,
)


def day_block() -> Column:
    return shiftright("time_stamp", 6)


def day_bit(condition: Column) -> Column:
    """Return the bitmask for the row's day within its block, or 0 if the condition is not met."""
    return when(condition, expr("shiftleft(1L, time_stamp & 63)")).otherwise(0)


def count_days_in_block(mask_col: str) -> Column:
    """Return an aggregate expression that counts distinct days across the bitmasks of one block."""
    return bit_count(bit_or(mask_col)).cast("long")


def collect_distinct_days(condition: Column) -> Column:
    """Aggregate the days matching the condition into a set, whose size is bounded by the date range."""
    return collect_set(when(condition, col("time_stamp")))


def purchase_span() -> list[Column]:
    """Return aggregate expressions for the purchase count and the first and last purchase days."""
    return [
        F.sum("buys").alias("buys"),
        F.min("first_buy_day").alias("first_buy_day"),
        F.max("last_buy_day").alias("last_buy_day"),
    ]


def is_repeat() -> Column:
    """Return whether purchases span multiple days. Same-day purchases do not count as repeats."""
    return col("first_buy_day") < col("last_buy_day")


def month_of(day_col: str = "time_stamp") -> Column:
    """Extract the month from an MMDD integer (month * 100 + day)."""
    return floor(col(day_col) / 100).cast("int")
