"""Atomic updates to versioned Parquet tables, applied once per batch.

An update writes to ``<table>/version=<n>`` and then commits by writing ``_commits/<n>.json``. Readers
follow the latest commit, so files from an interrupted update stay invisible until a retry
overwrites them. Each folder supports a single writer and any number of concurrent readers.

Nothing is deleted, since a reader may still be using an older version. Folders numbered below
the latest commit's ``base``, or missing from the parts listed in its ``layout``, are no longer part
of the table and are left for a retention policy to clean up.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from secondsale.sources.folder import Folder

COMMITS = "_commits"


@dataclass(frozen=True)
class Version:
    """A snapshot of the tables in ``root``, made up of the files from versions ``base`` through ``number``.

    ``layout`` holds extra JSON metadata stored with the commit. Each update inherits the previous metadata.
    """

    root: Folder
    number: int = 0
    base: int = 1
    batches: frozenset[int] = frozenset()
    layout: dict[str, Any] = field(default_factory=dict)

    @property
    def n_parts(self) -> int:
        """The number of updates a reader must combine, or 0 before the first commit."""
        return self.number - self.base + 1

    def committed(self) -> Version:
        if not self.n_parts:
            raise FileNotFoundError(f"Nothing has been committed to {self.root.path}")
        return self

    def emptied(self) -> Version:
        """Return a version with no rows or batches, as the starting point for a full rebuild."""
        return Version(self.root, self.number, base=self.number + 1)

    def folder(self, table: str) -> Folder:
        return self.root / table / f"version={self.number}"

    def write(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        (self.root / table).write_table(f"version={self.number}", df, partition_by)

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """Read the table, with a ``version`` column identifying the update that wrote each row."""
        return self.read_parts(table, self.committed().parts(table), schema)

    def parts(self, table: str) -> list[Folder]:
        """Return the table's folder for each update in this snapshot."""
        return [
            self.root / table / f"version={number}"
            for number in range(self.base, self.number + 1)
        ]

    def read_parts(
        self, table: str, folders: Iterable[Folder], schema: StructType | None = None
    ) -> DataFrame:
        """Like ``read``, but limited to the given ``parts`` or their partitions."""
        reader = self.root.spark.read.option("basePath", (self.root / table).path)
        return (reader if schema is None else reader.schema(schema)).parquet(
            *[folder.path for folder in folders]
        )


def latest_version(root: Folder) -> Version:
    """Return the latest committed version, or version 0 if there is none.

    Commit numbers are contiguous, so binary search finds the last one without a directory listing.
    """
    commits = root / COMMITS

    def is_commit_missing(number: int) -> bool:
        return not (commits / f"{_commit_name(number)}.json").exists()

    upper_bound = 1
    while not is_commit_missing(upper_bound):
        upper_bound *= 2
    for number in reversed(
        range(
            1,
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_commit_missing
            ),
        )
    ):
        if record := commits.read_record(_commit_name(number)):
            batches = frozenset(
                batch
                for first, last in record["batches"]
                for batch in range(first, last + 1)
            )
            return Version(
                root, number, record["base"], batches, record.get("layout", {})
            )
    return Version(root)


@contextmanager
def next_version(
    previous: Version, batches: Collection[int], replace: bool = False
) -> Iterator[Version]:
    """Yield a new version to write to, and commit it with its batch numbers if the block succeeds.

    Its rows are appended to those of the previous version, or supersede them if ``replace`` is set.
    """
    number = previous.number + 1
    base = number if replace else previous.base
    pending_version = Version(
        previous.root,
        number,
        base,
        previous.batches.union(batches),
        dict(previous.layout),
    )
    yield pending_version
    record = {
        "base": base,
        "batches": _to_ranges(pending_version.batches),
        "layout": pending_version.layout,
    }
    (pending_version.root / COMMITS).write_record(_commit_name(number), record)


def _commit_name(number: int) -> str:
    return f"{number:010d}"


def _to_ranges(numbers: Iterable[int]) -> list[list[int]]:
    """Collapse consecutive numbers into [first, last] ranges to keep a long-running stream's commit record small."""
    ranges: list[list[int]] = []
    for number in sorted(numbers):
        if ranges and ranges[-1][1] == number - 1:
            ranges[-1][1] = number
        else:
            ranges.append([number, number])
    return ranges


def batch_numbers(batches: DataFrame) -> list[int]:
    """Return the sorted distinct ``batch_no`` values. Collects one row per batch, regardless of batch size."""
    return sorted(
        row.batch_no for row in batches.select("batch_no").distinct().collect()
    )
