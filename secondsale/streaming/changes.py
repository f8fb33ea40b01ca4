"""Running totals with before and after values for each micro-batch.

Counting buyers or repeat buyers needs chained aggregations, which Spark doesn't support in update
mode. Instead, each micro-batch appends its partial sums per detail key, such as a user-seller pair, to a
stored table. Comparing against the previous totals for those keys identifies new buyers and repeat buyers.
Arbitrarily late data is accepted, so this state never expires. Stored as Parquet, it uses no memory and needs
no reload on restart. Rows are pre-aggregated before every shuffle, so hot keys don't cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, inline, lit, struct, when

from secondsale.functions.actions import is_purchase, sum_columns
from secondsale.operators.joins import bloom_prefilter
from secondsale.sources.folder import Folder
from secondsale.streaming.runner import appending_once, read_appended

PURCHASE_MOMENTS = ["buys", "day_sum", "day_square_sum"]


def upsert_totals(
    batch_df: DataFrame,
    batch_id: int,
    keys: Sequence[str],
    amount_cols: Sequence[str],
    state_folder: Folder,
) -> DataFrame:
    """Idempotently store a micro-batch's partial sums and return the totals for its keys, which must be integers.

    Current totals have ``sign`` 1. Existing keys also get a retraction row with ``sign`` -1 and their previous totals.
    """
    deltas_df = (
        batch_df.groupBy(*keys)
        .agg(*sum_columns(amount_cols))
        .withColumn("micro_batch", lit(batch_id).cast("long"))
    )
    appending_once(state_folder, lambda df, temp_folder, pending_version: df)(
        deltas_df, batch_id
    )
    stored_df = read_appended(state_folder)
    is_prior_batch = col("micro_batch") < batch_id
    current_df = stored_df.filter(col("micro_batch") == batch_id)
    if batch_id == 0:
        return current_df.select(*keys, lit(1).alias("sign"), *amount_cols)
    after = struct(lit(1).alias("sign"), *sum_columns(amount_cols))
    prior_sums = [
        F.sum(when(is_prior_batch, col(name))).alias(name) for name in amount_cols
    ]
    before = struct(F.max(when(is_prior_batch, -1)).alias("sign"), *prior_sums)
    return (
        current_df.unionByName(
            bloom_prefilter(stored_df.filter(is_prior_batch), current_df, keys)
        )
        .groupBy(*keys)
        .agg(
            array(after, before).alias("states"),
            bool_or(~is_prior_batch).alias("is_changed"),
        )
        .filter("is_changed")
        .select(*keys, inline("states"))
        .dropna(subset="sign")
    )


def day_moments() -> list[Column]:
    """Return the purchase day and its square as exact decimals, or 0 for non-purchase actions."""
    day = when(is_purchase(), col("time_stamp")).otherwise(0).cast("decimal(10, 0)")
    return [day.alias("day_sum"), (day * day).alias("day_square_sum")]


def has_multiple_purchase_days() -> Column:
    """Check whether purchase days have nonzero variance. Uses sums because, unlike min and max, they can be retracted."""
    return col("buys") * col("day_square_sum") > col("day_sum") * col("day_sum")
