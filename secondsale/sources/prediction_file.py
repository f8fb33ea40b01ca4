"""Write predictions as CSV."""

from pyspark.sql import DataFrame

from secondsale.sources.folder import Folder

PREDICTION_FILE = "predictions_csv"

# RFC 4180: quotes are escaped by doubling; backslashes and leading or trailing spaces are preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_predictions(predictions: DataFrame, output: Folder) -> None:
    """Overwrite ``<output>/predictions_csv`` with CSV part files, each with a header row."""
    predictions.write.mode("overwrite").options(**CSV_OPTIONS).csv(
        (output / PREDICTION_FILE).path
    )
