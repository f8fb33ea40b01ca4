"""A folder of named Parquet tables and small JSON records."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A directory for job outputs on a Hadoop-compatible file system.

    Jobs write only to named child paths, so other contents of the folder are left untouched.
    """

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self.locate()
        return file_system.exists(path)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a Parquet table, overwriting any existing table with the same name."""
        writer = df.write.mode("overwrite")
        if partition_by:
            # Force static overwrite: if the session uses dynamic mode, partitions with no new rows would be kept.
            writer = writer.partitionBy(*partition_by).option(
                "partitionOverwriteMode", "static"
            )
        writer.parquet((self / name).path)

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        if schema is None:
            return self.spark.read.parquet((self / name).path)
        df = self.spark.read.schema(schema).parquet((self / name).path)
        # Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(*schema.names)

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table and read it back."""
        self.write_table(name, df, partition_by)
        return self.read_table(name, df.schema)

    def write_record(self, name: str, record: dict[str, Any]) -> None:
        (self / f"{name}.json").write_bytes(json.dumps(record).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file at this path, overwriting any existing file."""
        file_system, path = self.locate()
        stream = file_system.create(path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_record(self, name: str) -> dict[str, Any] | None:
        """Read a JSON record, or return None if it is missing or only partially written."""
        file_system, path = (self / f"{name}.json").locate()
        if not file_system.exists(path):
            return None
        stream = file_system.open(path)
        try:
            return json.loads(stream.readAllBytes())
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()

    def require_record(self, name: str) -> dict[str, Any]:
        record = self.read_record(name)
        if record is None:
            raise FileNotFoundError(f"{self.path} holds no complete {name}.json")
        return record

    def locate(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
