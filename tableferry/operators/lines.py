"""Classify raw file lines as valid records, rejected lines or skipped non-data lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.lines import Layout
from tableferry.functions.names import column

OUTCOME_COLUMN = "line_outcome"
LOADED = "loaded"
REJECTED = "rejected"
SKIPPED = "skipped"
_RECORD = "_tableferry_record"


class ClassifiedLines:
    """Raw lines from the ``text`` column, parsed and classified according to ``layout``.

    Other columns, such as the dataset and the file name, are passed through.
    """

    def __init__(self, lines_df: DataFrame, layout: Layout, text: str = "line_text"):
        line = column(text)
        # Use a generator so that each record is parsed once. With a plain column, the optimizer
        # would inline the parse expression into every condition that references it.
        parsed_df = lines_df.withColumn(_RECORD, F.explode(F.array(layout.parse(line))))
        outcome = (
            F.when(layout.is_filler(line), SKIPPED)
            .when(layout.is_well_formed(line, F.col(_RECORD)), LOADED)
            .otherwise(REJECTED)
        )
        self._sorted = parsed_df.withColumn(OUTCOME_COLUMN, outcome)
        self._layout = layout
        self._text = text

    def outcomes(self) -> DataFrame:
        """Return every line with ``OUTCOME_COLUMN`` set to loaded, rejected or skipped."""
        return self._sorted.drop(_RECORD)

    def records(self) -> DataFrame:
        """Return the well-formed lines, with parsed fields replacing the raw text."""
        fields = [F.col(_RECORD)[name].alias(name) for name in self._layout.fields]
        valid_df = self._sorted.filter(F.col(OUTCOME_COLUMN) == LOADED)
        return valid_df.select("*", *fields).drop(self._text, _RECORD, OUTCOME_COLUMN)

    def rejects(self) -> DataFrame:
        """Return the malformed lines unchanged."""
        return (
            self.outcomes()
            .filter(F.col(OUTCOME_COLUMN) == REJECTED)
            .drop(OUTCOME_COLUMN)
        )
