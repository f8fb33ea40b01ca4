"""Make this package importable in the executors' Python workers without installing it there."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from secondsale.sources.folder import Folder
from secondsale.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the sources once per application. Skip if running from an archive, already shipped via ``--py-files``."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                zip_file.writestr(
                    module_path.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module_path.read_bytes(),
                )
        archive = Folder(spark, scratch_folder(spark, "sources").path + ".zip")
        archive.write_bytes(buffer.getvalue())
        sc.addPyFile(archive.path)
        _shipped_app_ids.add(sc.applicationId)
