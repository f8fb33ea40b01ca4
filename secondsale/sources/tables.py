"""Marketplace input tables, stored as Parquet in a single directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from secondsale import schema


@dataclass(frozen=True)
class Marketplace:
    """Reads ``<data_dir>/<table>.parquet`` with each table's declared schema."""

    spark: SparkSession
    data_dir: str

    @property
    def log(self) -> DataFrame:
        """The action log, one row per action. Duplicate rows represent separate actions."""
        return self._read("user_log", schema.LOG_SCHEMA)

    @property
    def batches(self) -> DataFrame:
        """Numbered incremental batches of actions that arrived after the log cutoff."""
        return self._read("log_batches", schema.BATCH_SCHEMA)

    @property
    def profiles(self) -> DataFrame:
        """Raw user-entered profiles, possibly several per user."""
        return self._read("user_info", schema.PROFILE_SCHEMA)

    @property
    def train_pairs(self) -> DataFrame:
        """Candidate pairs, labelled 1 where the user bought from the seller again."""
        return self._read("train_pairs", schema.TRAIN_PAIR_SCHEMA)

    @property
    def test_pairs(self) -> DataFrame:
        """Candidate pairs to be scored."""
        return self._read("test_pairs", schema.TEST_PAIR_SCHEMA)

    @property
    def log_lines(self) -> DataFrame:
        """An unparsed CSV export of the log, one row per line."""
        return self._read("log_lines", schema.LINE_SCHEMA)

    @property
    def profile_lines(self) -> DataFrame:
        """An unparsed CSV export of the profiles, one row per line."""
        return self._read("profile_lines", schema.LINE_SCHEMA)

    @property
    def pair_lines(self) -> DataFrame:
        """An unparsed CSV export of the training and test pairs, one row per line."""
        return self._read("pair_lines", schema.PAIR_LINE_SCHEMA)

    def _read(self, table: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.data_dir}/{table}.parquet"
        )
