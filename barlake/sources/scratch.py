"""Shared scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from barlake.sources.folders import get_hadoop_fs_and_path
from barlake.sources.tables import publish

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A path that nothing uses yet, in the shared folder named by ``spark.checkpoint.dir``."""
    return f"{_shared_folder(spark).rstrip('/')}/barlake-{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a scratch folder that is deleted when the application exits."""
    path = new_scratch_path(spark, label)
    fs, folder = get_hadoop_fs_and_path(spark, path)
    fs.mkdirs(folder)
    fs.deleteOnExit(folder)
    return path


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch folder that is deleted when the context exits."""
    path = create_temp_folder(spark, label)
    fs, folder = get_hadoop_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(folder, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so later actions don't recompute it."""
    return publish(df, f"{create_temp_folder(df.sparkSession, label)}/rows")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="barlake-"))
    return sc.getCheckpointDir()
