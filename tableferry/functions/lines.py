"""Expressions for filtering, validating and parsing individual lines of raw CSV and JSON files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.functions.names import quoted

# A CSV field: either quoted with inner quotes doubled, or unquoted with no commas or leading quote.
CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
JSON_WHITE_SPACE = " \t\r\n"
END_FIELD = "_tableferry_end"
_START_FIELD = "_tableferry_start"
_ERROR_FIELD = "_tableferry_error"


def is_blank(line: Column) -> Column:
    return F.trim(line) == ""


def add_json_end_marker(line: Column) -> Column:
    """Insert ``END_FIELD``, set to the line's hash, before the final closing brace.

    Spark's JSON parsers stop after the first value and ignore trailing content, so the second of
    two concatenated records would be silently dropped. The marker is parsed as a top-level field
    only if the line contains exactly one object.
    """
    body = F.btrim(line, F.lit(JSON_WHITE_SPACE))
    comma = F.when(body.rlike(r"^\{\s*+\}\z"), "").otherwise(",")
    marked_json = F.concat(
        F.left(body, F.length(body) - 1),
        comma,
        F.lit(f'"{END_FIELD}":'),
        F.xxhash64(line).cast("string"),
        F.lit("}"),
    )
    return F.when(body.startswith("{") & body.endswith("}"), marked_json)


@dataclass(frozen=True)
class CsvLayout:
    """CSV format with string fields. Blank lines and header rows may appear anywhere."""

    fields: Sequence[str]

    def is_filler(self, line: Column) -> Column:
        return is_blank(line) | (line == ",".join(self.fields))

    def parse(self, line: Column) -> Column:
        # The parser can strip a byte order mark from the first field and NUL characters from the
        # last, so pad the line with a dummy field at each end.
        names = [_START_FIELD, *self.fields, END_FIELD]
        schema = ", ".join(f"{quoted(name)} string" for name in names)
        options = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
        return F.from_csv(F.concat(F.lit(","), line, F.lit(",")), schema, options)

    def is_well_formed(self, line: Column, record: Column) -> Column:
        """Validate the raw line, since the parser accepts an unclosed quote in the last field."""
        return line.rlike(rf"^{CSV_FIELD}(?:,{CSV_FIELD}){{{len(self.fields) - 1}}}\z")


@dataclass(frozen=True)
class JsonLayout:
    """JSON Lines format (one object per line), parsed with an explicit DDL schema."""

    schema: str

    @property
    def fields(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def is_filler(self, line: Column) -> Column:
        return is_blank(line)

    def parse(self, line: Column) -> Column:
        options = {
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": "false",
            "columnNameOfCorruptRecord": _ERROR_FIELD,
        }
        schema = f"{self.schema}, {END_FIELD} bigint, {_ERROR_FIELD} string"
        return F.from_json(add_json_end_marker(line), schema, options)

    def is_well_formed(self, line: Column, record: Column) -> Column:
        """Check that the line is exactly one valid JSON object that conforms to the schema."""
        return (
            record[END_FIELD].eqNullSafe(F.xxhash64(line))
            & record[_ERROR_FIELD].isNull()
        )


Layout = CsvLayout | JsonLayout
