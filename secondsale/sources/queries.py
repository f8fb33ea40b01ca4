"""Jobs that validate and store the tables in a marketplace data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from secondsale.schema import PAIR_KEY
from secondsale.session import map_concurrently
from secondsale.sources import csv_lines
from secondsale.sources.csv_files import QUARANTINE
from secondsale.sources.log_store import counts_by_key, split_log
from secondsale.sources.scratch import output_folder
from secondsale.sources.tables import Marketplace

# Key columns of each slice. The first column determines which copy of the log is read.
SLICES = {
    "user": ["user_id"],
    "category": ["cat_id"],
    "seller": ["seller_id"],
    "pair": PAIR_KEY,
}


def rejected_input_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the CSV lines that fail validation, so the export can be repaired."""
    market = Marketplace(spark, data_dir)
    exports = [
        ("log", market.log_lines, csv_lines.LOG),
        ("profile", market.profile_lines, csv_lines.PROFILES),
        (
            "pair",
            market.pair_lines.filter("file_kind = 'train'"),
            csv_lines.TRAIN_PAIRS,
        ),
        ("pair", market.pair_lines.filter("file_kind = 'test'"), csv_lines.TEST_PAIRS),
    ]
    rejected_dfs = [
        csv_lines.find_invalid_lines(lines_df, layout).select(
            lit(origin).alias("origin"), "file_id", "line_no", "reason", "line"
        )
        for origin, lines_df, layout in exports
    ]
    return (output_folder(spark, output_dir) / QUARANTINE).save(
        "export", reduce(DataFrame.unionByName, rejected_dfs)
    )


def split_log_by_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of the log keyed by user, category and seller, and return per-key counts for each."""
    stores = split_log(
        Marketplace(spark, data_dir).log, output_folder(spark, output_dir)
    )
    return reduce(DataFrame.unionByName, map(counts_by_key, stores.values()))


def read_key_slices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the log, then read back all actions for the most active user, category, seller and pair."""
    log_df = Marketplace(spark, data_dir).log
    stores = split_log(log_df, output_folder(spark, output_dir))

    def read_slice(slice_name: str) -> DataFrame:
        keys = SLICES[slice_name]
        top_key = log_df.groupBy(*keys).count().orderBy(
            desc("count"), *keys
        ).first() or dict.fromkeys(keys)
        slice_df = stores[keys[0]].rows_of(top_key[keys[0]])
        for key in keys[1:]:
            slice_df = slice_df.filter(col(key) == top_key[key])
        return slice_df.select(lit(slice_name).alias("slice_name"), "*")

    return reduce(DataFrame.unionByName, map_concurrently(spark, read_slice, SLICES))
