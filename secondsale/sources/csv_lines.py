"""Validation rules for the lines of CSV input files.

Exports are dirty, and Spark's CSV reader would silently turn many malformed values into nulls, so lines
are validated as text first. A line is split at every comma, and each field is stripped of enclosing double
quotes and then of surrounding spaces. A number is a sequence of ASCII digits short enough for its column
type, optionally followed by ``.0``, since some tools export integers as floats.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, regexp_replace, when
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from secondsale.schema import (
    DEMOGRAPHICS,
    FAVOURITE,
    LOG_SCHEMA,
    PROFILE_SCHEMA,
    TRAIN_PAIR_SCHEMA,
)

MAX_DIGITS = {LongType(): 18, IntegerType(): 9}
ANY_FIELD = "[^,]*+"


def _number_pattern(column: StructField, max_code: int | None = None) -> str:
    """Build a regex for a number that fits the column type, or for a single-digit code up to ``max_code``."""
    max_digits = MAX_DIGITS[column.dataType]
    digits = (
        f"[0-9]{{1,{max_digits}}}"
        if max_code is None
        else f"0{{0,{max_digits - 1}}}[0-{max_code}]"
    )
    return rf"{digits}(?:\.0)?"


def _field_pattern(value_pattern: str, optional: bool = False) -> str:
    """Build a regex for a field that matches ``value_pattern`` once its quotes and spaces are stripped."""
    padded = f" *+(?:{value_pattern}){'?' if optional else ''} *+"
    return f'(?:{padded}|"{padded}")'


def _matches_fields(line: Column, field_patterns: Iterable[str]) -> Column:
    return line.rlike(rf"\A{','.join(field_patterns)}\z")


@dataclass(frozen=True)
class Layout:
    """The schema and validation rules for one type of file. Columns are matched by position.

    ``optional`` columns may be empty and ``blank`` columns must be empty. ``codes`` maps each
    single-digit code column to its maximum value.
    """

    schema: StructType
    optional: tuple[str, ...] = ()
    blank: tuple[str, ...] = ()
    codes: Mapping[str, int] = field(default_factory=dict)

    def is_good(self, line: Column) -> Column:
        """Validate a line with a single regex match, since nearly all lines are valid and need no diagnosis."""
        return _matches_fields(line, map(self._valid_field, self.schema))

    def values(self, valid_line: Column) -> Column:
        """Parse a valid line into a struct of typed fields."""
        return from_csv(
            regexp_replace(valid_line, r'[" ]|\.0', ""), self.schema.simpleString()
        )

    def reason(self, invalid_line: Column) -> Column:
        """Return the first validation rule that any field of an invalid line violates."""
        non_empty = rf"(?!{_field_pattern('')}(?:,|\z)){ANY_FIELD}"
        nullable_columns = self.optional + self.blank
        required_patterns = [
            ANY_FIELD if column.name in nullable_columns else non_empty
            for column in self.schema
        ]
        numeric_patterns = [
            _field_pattern(_number_pattern(column), optional=True)
            for column in self.schema
        ]
        return (
            when(
                ~_matches_fields(invalid_line, [ANY_FIELD] * len(self.schema)),
                "field_count",
            )
            .when(~_matches_fields(invalid_line, required_patterns), "missing_value")
            .when(~_matches_fields(invalid_line, numeric_patterns), "not_a_number")
            .otherwise("bad_code")
        )

    def _valid_field(self, column: StructField) -> str:
        if column.name in self.blank:
            return _field_pattern("")
        return _field_pattern(
            _number_pattern(column, self.codes.get(column.name)),
            column.name in self.optional,
        )


LOG = Layout(LOG_SCHEMA, optional=("brand_id",), codes={"action_type": FAVOURITE})
PROFILES = Layout(PROFILE_SCHEMA, optional=tuple(DEMOGRAPHICS))
TRAIN_PAIRS = Layout(TRAIN_PAIR_SCHEMA, codes={"label": 1})
TEST_PAIRS = Layout(TRAIN_PAIR_SCHEMA, blank=("label",))


def find_invalid_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """Return the rows that fail validation, each with its ``reason``.

    ``lines`` must have ``line_no`` and ``line`` columns. Empty lines and the first line of each file are skipped.
    """
    line = col("line")
    is_invalid = (col("line_no") != 1) & (line != "") & ~layout.is_good(line)
    return lines.filter(is_invalid).withColumn("reason", layout.reason(line))
