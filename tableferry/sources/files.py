"""Source for file-based datasets."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.sources.base import Source
from tableferry.storage import to_spark_uri

# By default, Spark truncates timestamps to milliseconds in text formats. For CSV it also trims
# whitespace and corrupts backslashes and NUL characters.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
_LOSSLESS_OPTIONS = {
    "json": _MICROSECOND_TIMESTAMP_OPTIONS,
    "csv": {
        **_MICROSECOND_TIMESTAMP_OPTIONS,
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


def get_lossless_write_options(file_format: str) -> dict[str, str]:
    """Return writer options that preserve values exactly in the given format."""
    return dict(_LOSSLESS_OPTIONS.get(file_format, {}))


def get_lossless_read_options(file_format: str) -> dict[str, str]:
    """Return reader options that round-trip data written with :func:`get_lossless_write_options`."""
    options = get_lossless_write_options(file_format)
    if file_format == "csv":
        # Null is written as an empty field and an empty string as "". The reader distinguishes
        # them only if nullValue is a sentinel that never occurs in the data.
        options.update(multiLine="true", nullValue=uuid.uuid4().hex)
    return options


@dataclass(frozen=True)
class FileSource(Source):
    """Reads files in any format Spark supports. The schema is inferred unless ``schema`` is set."""

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType | str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read.options(**self.options)
        return reader.load(to_spark_uri(self.path), self.format, self.schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame over existing and newly arriving files."""
        schema = self.schema or self.read(spark).schema
        reader = spark.readStream.options(**self.options)
        return reader.load(to_spark_uri(self.path), self.format, schema)
