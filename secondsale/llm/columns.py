"""Column helpers shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct, transform


def pack_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Pack the input columns into a ``row`` struct to avoid name collisions with an operator's temporary columns."""
    return rows.select(
        struct("*").alias("row"),
        *[value.alias(name) for name, value in temp_columns.items()],
    )


def unpack_columns(rows: DataFrame, results: Mapping[str | None, Column]) -> DataFrame:
    """Restore the packed columns and add each named result, replacing any column with the same name."""
    row = col("row")
    for name, value in results.items():
        row = row.withField(f"`{name}`", value) if name else row
    return rows.select(row.alias("row")).select("row.*")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. A lambda would otherwise re-evaluate it for every element."""
    return transform(array(value), body)[0]


def text_or_empty(text: Column | str) -> Column:
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )
