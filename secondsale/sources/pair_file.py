"""Load a CSV file of user-seller pairs to score, passing any extra columns through."""

import csv
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif, regexp_extract, regexp_replace

from secondsale.schema import PAIR_KEY
from secondsale.sources.csv_files import QUARANTINE
from secondsale.sources.folder import Folder
from secondsale.sources.prediction_file import CSV_OPTIONS

REQUESTED_PAIRS = "requested_pairs"
_ID_PATTERN = r"\A *(-?[0-9]+)(?:\.0)? *\z"


@dataclass(frozen=True)
class PairFile:
    """A loaded pair file. ``rows`` has the pair key, then ``field_2``, ``field_3``, etc., regardless of ``header``."""

    header: list[str]
    rows: DataFrame

    @classmethod
    def load(cls, path: str, output: Folder) -> "PairFile":
        """Read a UTF-8 CSV file with RFC 4180 quoting, whose first two fields are the user and seller IDs.

        Extra fields are kept as strings, with empty values as null. Records are quarantined if either ID is
        invalid or their field count differs from the header's. Fields may contain line breaks, so each file
        is read by a single task.
        """
        first_line = output.spark.read.text(path, lineSep="\n").first()
        header = (
            next(csv.reader([first_line.value.lstrip("\ufeff")]))
            if first_line
            else PAIR_KEY
        )
        columns = [*PAIR_KEY, *(f"field_{index}" for index in range(2, len(header)))]
        schema = ", ".join(f"{name} string" for name in [*columns, "malformed"])
        reader = output.spark.read.schema(schema).options(**CSV_OPTIONS)
        # With any other line separator, the reader would alter line breaks inside quoted fields.
        records = reader.csv(
            path, multiLine=True, lineSep="\n", columnNameOfCorruptRecord="malformed"
        )
        if first_line and first_line.value.endswith("\r"):
            records = records.withColumn(
                columns[-1], regexp_replace(columns[-1], r"\r\z", "")
            )

        records = output.save("records", records)
        user_id, seller_id = (
            regexp_extract(name, _ID_PATTERN, 1).try_cast("long").alias(name)
            for name in PAIR_KEY
        )
        is_valid = (
            col("malformed").isNull() & user_id.isNotNull() & seller_id.isNotNull()
        )
        (output / QUARANTINE).write_table(REQUESTED_PAIRS, records.filter(~is_valid))
        extras = [nullif(name, lit("")).alias(name) for name in columns[2:]]
        return cls(
            header,
            output.save(
                REQUESTED_PAIRS,
                records.filter(is_valid).select(user_id, seller_id, *extras),
            ),
        )

    def with_own_names(self, df: DataFrame, *added: str) -> DataFrame:
        """Restore the file's column names and append the ``added`` columns, replacing any with the same name."""
        aliases = zip(self.rows.columns, self.header)
        return df.select(
            *[
                col(column).alias(name)
                for column, name in aliases
                if name.lower() not in added
            ],
            *added,
        )
