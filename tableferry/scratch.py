"""Intermediate tables stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tableferry.errors import SettingsError
from tableferry.storage import ManagedFolder, to_spark_uri


def get_shared_folder(spark: SparkSession) -> str:
    """The working folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without that setting: anywhere else a temporary
    folder would be lost together with its machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise SettingsError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableferry-"))
        checkpoint_dir = sc.getCheckpointDir()
    return to_spark_uri(checkpoint_dir)


def create_work_folder(spark: SparkSession) -> ManagedFolder:
    """Reserve an unused folder that every executor can access."""
    return ManagedFolder(spark, get_shared_folder(spark))


class RowCounter:
    """Counts the rows in a write, optionally only those matching the SQL condition ``counting``.

    The count is observed in the write's own tasks, so it needs no extra pass, and Spark reports
    each task once regardless of retries.
    """

    def __init__(self, df: DataFrame, counting: str = "true"):
        self._observation = Observation()
        self.rows = df.observe(
            self._observation, F.expr(f"count_if({counting}) AS row_count")
        )

    @property
    def count(self) -> int:
        """The row count, available once ``rows`` has been written."""
        return self._observation.get["row_count"]


def materialize_rows(
    df: DataFrame, uri: str, counting: str = "true"
) -> tuple[DataFrame, int]:
    """Write ``df`` to a new folder to truncate its lineage; return the copy and its row count."""
    counter = RowCounter(df, counting)
    counter.rows.write.parquet(uri)
    return df.sparkSession.read.schema(df.schema).parquet(uri), counter.count


class Scratch:
    """Manages intermediate tables, removing them when the ``with`` block exits.

    When not used as a context manager, the tables are kept until the application ends, so that
    lazily evaluated results can still read them.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[ManagedFolder] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, df: DataFrame, counting: str = "true") -> tuple[DataFrame, int]:
        """Materialize ``df`` in the shared folder; return the stored copy and its row count."""
        folder = create_work_folder(self._spark)
        self._folders.append(folder)
        result = materialize_rows(df, folder.uri, counting)
        folder.remove_at_exit()
        return result
