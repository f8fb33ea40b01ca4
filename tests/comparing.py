"""Compare DataFrames against expected rows and DuckDB query results."""

import math
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
}


def run_sql(data_dir: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over a data directory and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(sql)
        return [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(result.columns, result.types)
        ], result.fetchall()


def _sort_key(row: tuple) -> list:
    """Sort by non-float values first, so floating-point error can't reorder rows."""
    exact_values = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return [
        repr(exact_values),
        [round(value, 6) for value in row if isinstance(value, float)],
    ]


def assert_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"

    def values_match(a, b) -> bool:
        use_tolerance = isinstance(a, float) and b is not None
        return (
            math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
            if use_tolerance
            else a == b
        )

    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected_dtypes, expected_rows = run_sql(data_dir, sql)
    assert actual_df.dtypes == expected_dtypes
    assert_rows(actual_df, expected_rows)


def pairwise_auc(scores, labels) -> float:
    """Compute ROC AUC by brute force over all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2
    )


def fit_logistic(x: np.ndarray, targets: np.ndarray, l2_penalty: float) -> np.ndarray:
    """Return the weights, then the intercept, that minimise mean cross-entropy plus ``l2_penalty * sum(weights**2)``."""
    design_matrix = np.column_stack([x, np.ones(len(x))])
    ridge = np.diag([2 * l2_penalty] * (design_matrix.shape[1] - 1) + [0])
    weights = np.zeros(design_matrix.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-design_matrix @ weights))
        hessian = (design_matrix.T * p * (1 - p)) @ design_matrix / len(x) + ridge
        weights -= np.linalg.solve(
            hessian, design_matrix.T @ (p - targets) / len(x) + ridge @ weights
        )
    return weights


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()
