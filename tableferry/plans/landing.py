"""Load CSV or JSON files from a landing zone, quarantining malformed lines instead of failing."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.lines import Layout
from tableferry.operators.columns import flatten_structs
from tableferry.operators.lines import ClassifiedLines
from tableferry.plans.load import Load, run_load
from tableferry.session import run_concurrently, create_local_dataframe
from tableferry.sources import FileSource
from tableferry.storage import FileSystem, to_spark_uri
from tableferry.targets import Target

_LANDED_SCHEMA = "line_text string, dataset string"


def write_landing_lines(df: DataFrame, base_uri: str) -> None:
    """Write ``line_text`` as text files partitioned by ``dataset``."""
    df.select("line_text", "dataset").write.partitionBy("dataset").text(
        to_spark_uri(base_uri)
    )


def read_landing_lines(
    spark: SparkSession, base_uri: str, stream: bool = False
) -> DataFrame:
    """Read ``dataset``, ``file_name`` and ``line_text`` from all ``dataset=<name>`` partitions."""
    source = FileSource(base_uri, "text", schema=_LANDED_SCHEMA)
    if not (
        stream or FileSystem(spark, base_uri).visible_names(to_spark_uri(base_uri))
    ):
        return create_local_dataframe(
            spark, [], "dataset string, file_name string, line_text string"
        )
    lines_df = source.stream(spark) if stream else source.read(spark)
    # An empty dataset name is read back as a null partition value.
    dataset_col = F.coalesce("dataset", F.lit("")).alias("dataset")
    return lines_df.select(
        dataset_col, F.col("_metadata.file_name").alias("file_name"), "line_text"
    )


def load_lines(
    spark: SparkSession,
    load: Load,
    layout: Layout,
    quarantine: Target,
    label: str | None = None,
) -> tuple[int, int]:
    """Parse and load raw text lines, returning the loaded and rejected row counts.

    The load's transformations apply to the parsed fields, with nested structs flattened.
    Malformed lines are written to ``quarantine`` unchanged.
    """
    lines = ClassifiedLines(load.source_rows(spark), layout)
    parsed_df = flatten_structs(lines.records())
    loads = [replace(load, source=parsed_df), Load(lines.rejects(), quarantine)]
    loaded, rejected = run_concurrently(
        spark, lambda plan: run_load(spark, plan, label), loads, 2
    )
    return loaded.rows_written, rejected.rows_written
