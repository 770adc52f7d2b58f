"""Input tables and output locations for the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans.settings import Settings
from tableferry.scratch import create_work_folder
from tableferry.sources import FileSource
from tableferry.storage import join_uri
from tableferry.targets import FileTarget


def get_conf_path(name: str) -> str:
    """Return the path of a settings or SQL file bundled with the jobs."""
    return str(Path(__file__).parent / "conf" / name)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, prepending a ``label_col`` column with each one's key."""
    labelled_dfs = [
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


class Workspace:
    """Read-only input tables in ``data_dir`` and a new shared folder for a job's output."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.folder = create_work_folder(spark).uri

    def path(self, name: str) -> str:
        return join_uri(self.folder, name)

    def source(self, name: str) -> FileSource:
        return FileSource(join_uri(self.data_dir, f"{name}.parquet"))

    def table(self, name: str) -> DataFrame:
        return self.source(name).read(self.spark)

    def register(self, *names: str) -> None:
        """Register each input table as a temporary view with the same name."""
        for name in names:
            self.table(name).createOrReplaceTempView(name)

    def target(self, name: str, partition_by: Sequence[str] = ()) -> FileTarget:
        return FileTarget(self.path(name), partition_by=partition_by)

    def copy_of(self, name: str, partition_by: Sequence[str] = ()) -> FileTarget:
        """Create a target seeded with the rows of the input table ``name``."""
        target = self.target(name, partition_by)
        target.append(self.table(name))
        return target

    def settings(
        self, variables: Mapping[str, object] | str = "", **overrides: object
    ) -> Settings:
        """Build settings that read datasets from ``data_dir`` and write targets to this folder."""
        defaults = {
            "path": join_uri(self.data_dir, "#dataSet#.parquet"),
            "targetURI": self.folder,
        }
        return Settings({**defaults, **overrides}, variables)
