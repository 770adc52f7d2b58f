"""Base classes shared by all sources."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tableferry.errors import SettingsError
from tableferry.storage import read_text

_PLACEHOLDER = re.compile(r"\{\{\s*([A-Za-z_][\w.]*)\s*\}\}")


class Source(ABC):
    """Abstract source that reads a single dataset."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read the dataset with the source's current schema."""


@dataclass(frozen=True)
class Selection:
    """The table, table function or query to read from a SQL source.

    The order of precedence is ``sql_file``, ``function``, then ``table``. The file's
    ``{{ name }}`` placeholders are substituted from ``parameters`` without escaping, so both
    the file and the parameters must be trusted input.
    """

    table: str | None = None
    function: str | None = None
    sql_file: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if not (self.table or self.function or self.sql_file):
            raise SettingsError(
                "name a source: a SQL file, a table function or a table"
            )

    def query(self, spark: SparkSession, function_template: str = "{}") -> str | None:
        """Return the SQL query to run, or None if the table should be read directly."""
        if self.sql_file:
            sql = _PLACEHOLDER.sub(self._parameter, read_text(spark, self.sql_file))
            # Strip a trailing semicolon (and any comments after it), as it is invalid in a subquery.
            return re.sub(r";(?:\s|--[^\n]*+)*+\Z", "", sql).strip()
        if self.function:
            return f"SELECT * FROM {function_template.format(self.function)}"
        return None

    def _parameter(self, match: re.Match) -> str:
        if match[1] not in self.parameters:
            raise SettingsError(
                f"no value for the placeholder {match[0]} in {self.sql_file}"
            )
        return str(self.parameters[match[1]])
