"""Fingerprint a job's inputs to detect changes, including across Spark sessions."""

import hashlib
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

# Expression IDs of attributes and lambda variables differ between sessions.
_EXPR_ID_PATTERN = re.compile(r"(?<=lambda )\w+#\d+|#\d+")
_MAX_PLAN_FIELDS = 2**31 - 1


def fingerprint_files(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the path, length and modification time of all files at or under the paths, without opening them."""
    files = spark.read.format("binaryFile").load(
        sorted(set(paths)), recursiveFileLookup=True
    )
    digests = xxhash64("path", "length", "modificationTime").cast("decimal(20, 0)")
    # Without coalesce, Spark would size the task count by file bytes even though only metadata is read.
    n_files, checksum = (
        files.coalesce(spark.sparkContext.defaultParallelism)
        .agg(count("*"), F.sum(digests))
        .first()
    )
    return f"{n_files}:{checksum}"


def fingerprint(*dfs: DataFrame) -> str | None:
    """Hash the DataFrames' query plans and input file metadata, or return None if these don't determine the rows.

    That applies to in-memory or database sources, nondeterministic or time-dependent expressions, and UDFs.
    """
    signatures, paths = [], []
    for df in dfs:
        plan = df._jdf.queryExecution().analyzed()
        root_paths = [_root_paths(leaf) for leaf in _seq_to_list(plan.collectLeaves())]
        if (
            None in root_paths
            or not plan.deterministic()
            or _uses_udf_or_current_time(df.sparkSession, plan)
        ):
            return None
        plan_text = _normalize_expr_ids(
            plan.treeString(True, False, _MAX_PLAN_FIELDS, False, False)
        )
        signatures.append((plan_text, df.schema.simpleString(), root_paths))
        paths += [path for leaf_paths in root_paths for path in leaf_paths]
    return hashlib.sha256(
        repr((signatures, fingerprint_files(dfs[0].sparkSession, paths))).encode()
    ).hexdigest()


def _root_paths(leaf) -> list[str] | None:
    if (
        leaf.nodeName() != "LogicalRelation"
        or leaf.relation().getClass().getSimpleName() != "HadoopFsRelation"
    ):
        return None
    return [
        path.toString() for path in _seq_to_list(leaf.relation().location().rootPaths())
    ]


def _uses_udf_or_current_time(spark: SparkSession, plan) -> bool:
    patterns = spark._jvm.org.apache.spark.sql.catalyst.trees.TreePattern
    return any(
        plan.containsPattern(patterns.withName(name))
        for name in ("PYTHON_UDF", "SCALA_UDF", "CURRENT_LIKE")
    )


def _normalize_expr_ids(plan_text: str) -> str:
    id_map: dict[str, int] = {}
    return _EXPR_ID_PATTERN.sub(
        lambda match: f"#{id_map.setdefault(match[0], len(id_map))}", plan_text
    )


def _seq_to_list(scala_seq) -> list:
    return [scala_seq.apply(index) for index in range(scala_seq.size())]
