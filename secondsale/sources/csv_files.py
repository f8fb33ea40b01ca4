"""Load folders of CSV files into typed tables, and quarantine invalid lines with their location and reason.

Files are read as splittable text, so a large file is processed by many tasks. Each file is parsed
once, and valid rows are never shuffled.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from secondsale.session import map_concurrently
from secondsale.sources import csv_lines
from secondsale.sources.csv_lines import Layout
from secondsale.sources.fingerprints import fingerprint_files
from secondsale.sources.folder import Folder
from secondsale.sources.saved_tables import SavedTables
from secondsale.sources.scratch import temporary_folder

QUARANTINE = "quarantine"

# Keyed by export subfolder, which is also the name of the table loaded from it.
LAYOUTS = {
    "log": csv_lines.LOG,
    "profiles": csv_lines.PROFILES,
    "train_pairs": csv_lines.TRAIN_PAIRS,
    "test_pairs": csv_lines.TEST_PAIRS,
}


class ParseResult(NamedTuple):
    """Typed rows for valid lines, and ``file``, ``line_no``, ``reason`` and ``line`` for invalid ones."""

    good: DataFrame
    bad: DataFrame


def scan_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under a path, each with its source file and split offset."""
    return reader.text(path, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def parse_lines(lines: DataFrame, layout: Layout, staging_dir: Folder) -> ParseResult:
    """Validate and parse the unmodified output of ``scan_lines``. The results are backed by files in ``staging_dir``.

    The first line of each file is always treated as a header. Headers and empty lines are skipped.
    """
    line, is_valid = col("line"), col("is_good")
    validated = lines.withColumns(
        {"position": monotonically_increasing_id(), "is_good": layout.is_good(line)}
    )
    staged = staging_dir.save(
        "lines",
        validated.withColumns(
            {
                "values": when(is_valid, layout.values(line)),
                "line": when(~is_valid, line),
            }
        ),
    )
    splits = staging_dir.save("splits", _compute_split_offsets(staged))
    return ParseResult(
        _select_valid_rows(staged, splits),
        _select_quarantined_lines(staged, splits, layout),
    )


def _compute_split_offsets(staged: DataFrame) -> DataFrame:
    """Return one row per split with its first line's position and the number of preceding lines in the file."""
    preceding = (
        Window.partitionBy("file")
        .orderBy("split_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        staged.groupBy("file", "split_start")
        .agg(
            count("*").alias("n_lines"),
            F.min("position").alias("first_position"),
            min_by("is_good", "position").alias("first_is_good"),
        )
        .withColumn("lines_before", coalesce(F.sum("n_lines").over(preceding), lit(0)))
    )


def _select_valid_rows(staged: DataFrame, splits: DataFrame) -> DataFrame:
    valid = staged.filter("is_good")
    data_like_headers = splits.filter("split_start = 0 AND first_is_good")
    if not data_like_headers.isEmpty():
        valid = valid.join(
            data_like_headers.select(col("first_position").alias("position")),
            "position",
            "left_anti",
        )
    return valid.select("values.*")


def _select_quarantined_lines(
    staged: DataFrame, splits: DataFrame, layout: Layout
) -> DataFrame:
    line_no = col("lines_before") + col("position") - col("first_position") + 1
    numbered = (
        staged.filter(~col("is_good"))
        .join(splits, ["file", "split_start"])
        .withColumn("line_no", line_no)
    )
    return csv_lines.find_invalid_lines(numbered, layout).select(
        "file", "line_no", "reason", "line"
    )


def export_paths(export: Folder) -> dict[str, str]:
    """Return the subfolder path of each table in an export. Test pairs are optional."""
    return {
        table: (export / table).path
        for table in LAYOUTS
        if table != "test_pairs" or (export / table).exists()
    }


def load_files(
    paths: Mapping[str, str], output: Folder, resume: bool = False
) -> list[DataFrame]:
    """Load each table's file, or folder of files, to ``<output>/<table>`` and ``<output>/quarantine/<table>``.

    Returns the typed tables, read back from storage. A rerun overwrites them. With ``resume``, tables completed
    by an interrupted run are reused, unless an input file has since been added, removed or modified.
    """
    inputs = {
        "paths": dict(paths),
        "files": fingerprint_files(output.spark, paths.values()),
    }
    saved_tables = SavedTables(output, inputs, resume)

    def parse_and_quarantine(table: str, staging_dir: Folder) -> DataFrame:
        parsed = parse_lines(
            scan_lines(output.spark.read, paths[table]), LAYOUTS[table], staging_dir
        )
        (output / QUARANTINE).write_table(table, parsed.bad)
        return parsed.good

    def load(table: str) -> DataFrame:
        with temporary_folder(output.spark) as staging_dir:
            return saved_tables.get(
                table, lambda: parse_and_quarantine(table, staging_dir)
            )

    return map_concurrently(output.spark, load, paths)


def load_tables(
    export_dir: str, output: Folder, tables: Sequence[str]
) -> list[DataFrame]:
    """Load the given tables from their export subfolders. See ``load_files``."""
    return load_files({table: f"{export_dir}/{table}" for table in tables}, output)


def load_table(export_dir: str, table: str, output: Folder) -> DataFrame:
    """Load a single table from an export. See ``load_tables``."""
    return load_tables(export_dir, output, [table])[0]
