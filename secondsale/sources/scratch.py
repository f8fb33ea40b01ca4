"""Scratch space in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from secondsale.sources.folder import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="secondsale-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a uniquely named scratch folder under a per-application parent directory."""
    app_folder = (
        Folder(spark, _get_checkpoint_root(spark))
        / f"secondsale-{spark.sparkContext.applicationId}"
    )
    return app_folder / f"{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> Folder:
    """Return the folder at ``output_dir``, or a new scratch folder if none is given."""
    return Folder(spark, output_dir) if output_dir else scratch_folder(spark, "output")


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed only once.

    The stored copy survives executor loss and supports column pruning, and its size on
    disk lets Spark decide whether to broadcast it.
    """
    return scratch_folder(df.sparkSession, "checkpoint").save("rows", df)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[Folder]:
    """Yield a new scratch folder and delete it on exit."""
    folder = scratch_folder(spark, "temporary")
    try:
        yield folder
    finally:
        file_system, path = folder.locate()
        file_system.delete(path, True)
