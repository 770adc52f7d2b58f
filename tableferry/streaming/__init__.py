"""Streaming loads built on Structured Streaming."""

from tableferry.streaming.loads import (
    stream_lines,
    stream_load,
    stream_totals,
    stream_versions,
)

__all__ = ["stream_lines", "stream_load", "stream_totals", "stream_versions"]
