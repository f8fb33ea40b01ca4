"""Read corpus tables and locate the associated tokenizer files."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from secondsale.sources.scratch import materialize


@dataclass(frozen=True)
class Corpus:
    """Reads corpus tables from ``<data_dir>/<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    @property
    def documents(self) -> DataFrame:
        """The documents table: ``doc_id, text, lang, source, n_chars``.

        Text processing is expensive per byte, so a small table is repartitioned across all cores.
        """
        docs = self._read("documents")
        n_cores = self.spark.sparkContext.defaultParallelism
        return (
            materialize(docs.repartition(n_cores))
            if docs.rdd.getNumPartitions() < n_cores
            else docs
        )

    @property
    def pages(self) -> DataFrame:
        """The pages table: ``page_id, url, html``."""
        return self._read("pages")

    @property
    def embeddings(self) -> DataFrame:
        """The embeddings table: ``vec_id, embedding``."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``). Only the driver needs access."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return os.path.join(directory, name)
