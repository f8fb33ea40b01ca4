"""Table-level checkpointing for resumable jobs."""

import threading
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from secondsale.sources.folder import Folder

PROGRESS = "progress"


class SavedTables:
    """Saves each table once and marks it complete only after the write finishes.

    A new run resets the progress record first, so stale tables from earlier runs are not reused. With
    ``resume``, the record is kept if it was written with the same ``options``. Pass None for ``options``
    when the inputs cannot be identified; such a run never resumes.
    """

    def __init__(
        self, output: Folder, options: dict[str, Any] | None, resume: bool
    ) -> None:
        self._output, self._options = output, options
        progress = (
            output.read_record(PROGRESS) if resume and options is not None else None
        )
        self._schemas = (
            progress["complete"] if progress and progress["options"] == options else {}
        )
        self._opened: dict[str, DataFrame] = {}
        self._recording = threading.Lock()
        self._record()

    def get(
        self,
        name: str,
        compute: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Return the table from storage, computing and saving it first unless it is marked complete."""
        if name not in self._schemas:
            self._opened[name] = self._output.save(name, compute(), partition_by)
            with self._recording:
                self._schemas[name] = self._opened[name].schema.jsonValue()
                self._record()
        elif name not in self._opened:
            self._opened[name] = _read(self._output, name, self._schemas[name])
        return self._opened[name]

    def _record(self) -> None:
        self._output.write_record(
            PROGRESS, {"options": self._options, "complete": self._schemas}
        )


def read_complete(output: Folder, name: str) -> DataFrame:
    """Read a table from the latest run in ``output``, raising FileNotFoundError if it is not complete."""
    schemas = output.require_record(PROGRESS)["complete"]
    if name not in schemas:
        raise FileNotFoundError(
            f"The job in {output.path} has not completed the table {name}"
        )
    return _read(output, name, schemas[name])


def _read(output: Folder, name: str, schema_json: dict[str, Any]) -> DataFrame:
    return output.read_table(name, StructType.fromJson(schema_json))
