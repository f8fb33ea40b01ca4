"""Predicates and count expressions for the action types in the log."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from secondsale.schema import CART, CLICK, FAVOURITE, PURCHASE

# Maps each count column name to its action type code.
ACTION_COUNTS = {"clicks": CLICK, "carts": CART, "buys": PURCHASE, "favs": FAVOURITE}


def is_action(code: int) -> Column:
    return col("action_type") == code


def is_purchase() -> Column:
    return is_action(PURCHASE)


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 otherwise, as a long for summing."""
    return when(condition, 1).otherwise(0).cast("long")


def action_flags(prefix: str = "") -> list[Column]:
    """One-hot encode the action type as one indicator column per type."""
    return [
        indicator(is_action(code)).alias(prefix + name)
        for name, code in ACTION_COUNTS.items()
    ]


def sum_columns(columns) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
