"""Skew-tolerant many-to-one joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)

# A key is hot if it has more than this fraction of the rows, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01
MIN_HOT_ROWS = 32
MAX_SALTS = 1_024

# Maximum Bloom filter size in 64-bit words (one per row), regardless of the number of keys.
BLOOM_FILTER_WORDS = 1 << 21


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, using a single-pass sketch accurate to 0.1% of the row count."""
    top_k = expr(f"approx_top_k(key, {round(1 / HOT_KEY_FRACTION)}, 3000)")
    key_counts, n_rows = (
        rows.select(xxhash64(*keys).alias("key")).agg(top_k, F.count("*")).first()
    )
    return [
        key
        for key, count in key_counts
        if count > max(HOT_KEY_FRACTION * n_rows, MIN_HOT_ROWS)
    ]


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose integer keys occur in ``lookup``, plus false positives, without shuffling ``rows``.

    Uses a fixed-size broadcast Bloom filter. The false positive rate is 3% at ten million keys and
    approaches 100% at hundreds of millions, so an exact join must follow.
    """
    key_hash = xxhash64(*[col(key).cast("long") for key in keys]).alias("_draw")
    word_idx = (
        shiftrightunsigned("_draw", 12)
        .bitwiseAND(BLOOM_FILTER_WORDS - 1)
        .alias("_word")
    )
    bitmask = expr(
        "shiftleft(1L, int(_draw & 63)) | shiftleft(1L, int(shiftright(_draw, 6) & 63))"
    )
    bloom_filter = (
        lookup.select(key_hash).groupBy(word_idx).agg(bit_or(bitmask).alias("_bits"))
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", word_idx)
        .join(broadcast(bloom_filter), "_word")
    )
    return probed.filter(col("_bits").bitwiseAND(bitmask) == bitmask).select(
        *rows.columns
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    hot: Sequence[int] = (),
) -> DataFrame:
    """Join rows to a lookup table that is unique on the integer join keys.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small, and otherwise splits
    skewed partitions across tasks. However, it only splits when both sides come directly from the
    join's own shuffle and no downstream step reuses that partitioning. A lookup table produced by
    ``groupBy(keys)`` violates the first condition, and a downstream aggregation the second. Joining on
    the keys' bitwise complements returns the same rows with a shuffle that no other step can reuse,
    so skew join optimisation applies anywhere in a plan.

    AQE detects skew by compressed size, so it can miss exact duplicates, which compress very well.
    If ``rows`` may contain them, pass the result of ``find_hot_keys`` as ``hot`` to salt those keys.
    """
    if hot:
        rows, lookup = _salt_hot_keys(rows, lookup, keys, hot)
        return lookup_join(rows, lookup, [*keys, "_salt"], how).drop("_salt")
    key_aliases = {key: f"_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"~{key} = ~{alias}" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: Sequence[int] = ()
) -> DataFrame:
    """Keep rows whose keys occur in ``lookup``. Duplicate lookup keys do not multiply rows."""
    # Use an inner join: Spark may push a semi-join below the aggregation meant to reduce the rows first.
    return lookup_join(rows, lookup.select(*keys).distinct(), keys, "inner", hot)


def _salt_hot_keys(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], hot: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt rows with hot keys, and replicate the matching lookup rows for each salt value."""
    # Salts are hash-partitioned, so several per partition are needed for an even distribution.
    n_salts = min(
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), MAX_SALTS
    )
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{key}L' for key in hot)})"
    )
    # Unlike a random salt, the input partition id is stable across task retries.
    salt = when(is_hot, spark_partition_id() % n_salts).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
    return rows.withColumn("_salt", salt), lookup.withColumn(
        "_salt", explode(all_salts)
    )
