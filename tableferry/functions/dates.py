"""Strict parsing of dates and timestamps, independent of the session's time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex for the valid values of each fixed-width datetime pattern field.
FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MM": r"(?:0[1-9]|1[0-2])",
    "dd": r"(?:0[1-9]|[12]\d|3[01])",
    "HH": r"(?:[01]\d|2[0-3])",
    "mm": r"[0-5]\d",
    "ss": r"[0-5]\d",
}
# Spark datetime pattern letters for time-of-day and time zone fields.
TIME_LETTERS = set("HhKkmsSa")
ZONE_LETTERS = set("VzOXxZ")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a TIMESTAMP_NTZ in UTC."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def parse_datetime(text: Column, pattern: str) -> Column:
    """Parse ``text`` with a Spark datetime pattern, returning null on a mismatch or invalid date.

    The entire string must match. The pattern determines the result type: DATE, TIMESTAMP_NTZ if
    it includes a time of day, or TIMESTAMP if it includes a time zone.
    """
    letters = set(re.sub(r"'[^']*'", "", pattern))
    if letters & ZONE_LETTERS:
        parsed = F.try_to_timestamp(text, F.lit(pattern))
    elif letters & TIME_LETTERS:
        # Parse as UTC: in the session time zone, a time in a DST gap would shift by an hour.
        utc_timestamp = F.try_to_timestamp(
            F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X")
        )
        parsed = to_utc_timestamp_ntz(utc_timestamp)
    else:
        parsed = F.try_to_date(text, pattern)
    regex = _pattern_to_regex(pattern)
    return F.when(text.rlike(regex), parsed) if regex else parsed


def _pattern_to_regex(pattern: str) -> str | None:
    """Convert a fixed-width numeric datetime pattern to a regex; return None for other patterns.

    The regex rejects the signed and overlong years that Spark's parser accepts, and avoids the
    cost of a parser exception for each obviously malformed value.
    """
    parts = []
    for token in re.finditer(r"([A-Za-z])\1*|.", pattern):
        if token[0] in FIELD_PATTERNS:
            parts.append(FIELD_PATTERNS[token[0]])
        elif token[1] or token[0] in "'[]":
            return None
        else:
            parts.append(re.escape(token[0]))
    return "^" + "".join(parts) + r"\z"
