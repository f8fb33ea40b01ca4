"""Builders for small test datasets. All IDs, remarks and malformed lines are synthetic."""

import random
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from secondsale import schema
from secondsale.sources.folder import Folder
from secondsale.sources.literal import to_arrow_table

SCHEMAS = {
    "user_log": schema.LOG_SCHEMA,
    "log_batches": schema.BATCH_SCHEMA,
    "user_info": schema.PROFILE_SCHEMA,
    "train_pairs": schema.TRAIN_PAIR_SCHEMA,
    "test_pairs": schema.TEST_PAIR_SCHEMA,
    "log_lines": schema.LINE_SCHEMA,
    "profile_lines": schema.LINE_SCHEMA,
    "pair_lines": schema.PAIR_LINE_SCHEMA,
}

REMARKS = [
    None,
    "",
    "NULL",
    "a,b",
    'said "no"',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "  padded ",
]
REMARKS += ["lone\rreturn", "é券", "x" * 5000]

# Deliberately malformed field values, plus valid ones with unusual formatting.
EDGE_CASE_FIELDS = [
    "",
    " ",
    '""',
    '"',
    '" 1 "',
    ' "1"',
    '""1""',
    "1.0",
    "1.5",
    "1.",
    ".0",
    "1.0.0",
    "-1",
    "+1",
    "01",
    "4",
]
EDGE_CASE_FIELDS += [
    "n/a",
    "１",
    "1 1",
    "1\t",
    "1\u2028",
    "9" * 9,
    "9" * 10,
    "9" * 18,
    "9" * 19,
    "0" * 9 + "1",
]


def make_action(
    user: int,
    seller: int,
    day: int,
    action_type: int = schema.PURCHASE,
    item: int = 1,
    category: int = 1,
) -> tuple:
    return user, item, category, seller, None, day, action_type


def write_marketplace(path: Path, **tables: Sequence[tuple]) -> str:
    """Write a marketplace data directory. Omitted tables are written empty."""
    path.mkdir(exist_ok=True)
    for name, table_schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), table_schema), path / f"{name}.parquet"
        )
    return str(path)


USERS = [*range(1, 40), 2**40, 2**62]
SELLERS = [*range(100, 108), 2**35]
DAYS = [0, 63, 64, 501, 502, 565, 731, 801, 930, 1001, 1002, 1111, 999_999_999]


def random_actions(rng: random.Random, n_rows: int) -> list[tuple]:
    """Generate actions with user, seller and category skew, duplicates, large IDs, edge-case days and an unknown action code."""

    def sample_skewed(values: list[int]) -> int:
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    rows = [
        (
            sample_skewed(USERS),
            rng.randrange(12),
            sample_skewed([1, 2, 3, 4, 5]),
            sample_skewed(SELLERS),
            rng.choice([None, 7, 8]),
            rng.choice(DAYS),
            rng.choice([0, 0, 0, 1, 2, 2, 2, 3, 9]),
        )
        for _ in range(n_rows)
    ]
    return (
        rows
        + rng.choices(rows, k=n_rows // 4)
        + [make_action(2, 101, 1111)] * (n_rows // 2)
    )


def make_dirty_csv_lines(rng: random.Random, rows: Sequence[tuple]) -> list[str]:
    """Serialize rows as CSV lines, deliberately corrupting about a quarter of them."""
    lines = []
    for row in rows:
        fields = ["" if value is None else str(value) for value in row]
        corruption_type = rng.randrange(25)
        if corruption_type < 3:
            fields[rng.randrange(len(fields))] = rng.choice(EDGE_CASE_FIELDS)
        lines.append(
            ",".join(
                {3: fields[:-1], 4: [*fields, ""], 5: []}.get(corruption_type, fields)
            )
        )
    return lines


def write_dirty_marketplace(path: Path) -> str:
    """Write a data directory with conflicting records, duplicates, unmatched keys and sellers without buyers."""
    rng = random.Random(7)
    log = random_actions(rng, 600)
    log += [
        make_action(3, 200, 501, schema.CLICK, category=9),
        make_action(50, 201, 501),
        make_action(50, 201, 502),
    ]
    profiles = [
        (
            rng.choice([*USERS[3:], 77]),
            rng.choice([None, 0, 1, 2]),
            rng.choice([None, 0, 1]),
        )
        for _ in range(50)
    ]

    def sample_pair() -> tuple[int, int]:
        return rng.choice([*USERS, 77]), rng.choice([*SELLERS, 200, 999])

    train = (
        [(*sample_pair(), int(rng.random() < 0.3)) for _ in range(130)]
        + [(2, 101, 0)] * 60
        + [(50, 201, 1)]
    )
    test = [(*sample_pair(), rng.choice(REMARKS)) for _ in range(60)] + [
        (2, 101, remark) for remark in REMARKS
    ]

    def make_numbered_lines(
        file_id: int, rows: Sequence[tuple], *file_kind: str
    ) -> list[tuple]:
        return [
            (file_id, line_no, line, *file_kind)
            for line_no, line in enumerate(make_dirty_csv_lines(rng, rows), start=1)
        ]

    return write_marketplace(
        path,
        user_log=log,
        log_batches=[
            (rng.choice([1, 2, 5]), *row)
            for row in [*random_actions(rng, 100), make_action(60, 300, 1112)]
        ],
        user_info=[*profiles, (77, 4, 1)],
        train_pairs=train,
        test_pairs=test,
        log_lines=make_numbered_lines(1, log[:500]) + make_numbered_lines(2, log[500:]),
        profile_lines=make_numbered_lines(1, profiles),
        pair_lines=make_numbered_lines(1, train, "train")
        + make_numbered_lines(2, [(*row[:2], None) for row in test], "test"),
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@dataclass(frozen=True)
class SpyFolder(Folder):
    """Records written table names and their DataFrames, and simulates a crash after a partial write of ``stop_at``."""

    stop_at: str | None = None
    written: list[str] = field(default_factory=list)
    frames: dict[str, DataFrame] = field(default_factory=dict)

    def write_table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        if name == self.stop_at:
            super().write_table(name, df.limit(1), partition_by)
            raise SimulatedCrash(name)
        super().write_table(name, df, partition_by)
        self.written.append(name)
        self.frames[name] = df


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


# Simulate a large dataset by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
