"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They survive the loss of any executor, and are removed when the application ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatlake.storage.files import Folder

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique scratch path on shared storage."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def get_application_path(spark: SparkSession, name: str) -> str:
    """Return the scratch path for ``name``, which is the same for all jobs in this application."""
    return f"{_get_application_folder(spark)}/{name}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back.

    This truncates the lineage. It also gives the planner the actual size, so that a join
    broadcasts the result only if it is small.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Scratch space for a job's large intermediate results, deleted when its ``with`` block exits.

    Only DataFrames returned by :meth:`keep` remain readable afterwards.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.spark = spark
        parent = Folder(spark, _get_application_folder(spark))
        self._own = parent.new_subfolder(prefix)
        self._root = parent / self._own.name

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._own.discard()

    def store(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize ``df`` in the workspace, deleting its shuffle files right after the write."""
        return self._write(df, f"{self._root}/{prefix}-{uuid.uuid4().hex[:12]}")

    def keep(self, df: DataFrame, prefix: str) -> DataFrame:
        """Materialize a result that outlives the workspace."""
        return self._write(df, new_scratch_path(self.spark, prefix))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with _shuffle_cleanup_enabled(self.spark):
            df.write.parquet(path, compression="zstd")
        return self.spark.read.schema(df.schema).parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


_application_folders: dict[tuple[str, str], str] = {}


def _get_application_folder(spark: SparkSession) -> str:
    shared_root = _get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, shared_root)
    if cache_key not in _application_folders:
        parent = Folder(spark, shared_root)
        app_folder = parent.new_subfolder("beatlake")
        app_folder.discard_at_exit()
        _application_folders.setdefault(cache_key, parent / app_folder.name)
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise ValueError(
        "set spark.checkpoint.dir to a folder that all executors can reach"
    )
