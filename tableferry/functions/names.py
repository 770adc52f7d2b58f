"""Case-insensitive column name resolution, and quoting for names containing dots or spaces."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.errors import SchemaMismatch


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with this literal name."""
    return F.expr(quoted(name))


def columns(names: Iterable[str]) -> list[Column]:
    return [column(name) for name in names]


def find_name(available: Sequence[str], requested: str) -> str | None:
    """Return the case-insensitive match in ``available``, or None. Exact matches take priority."""
    if requested in available:
        return requested
    return next((name for name in available if name.lower() == requested.lower()), None)


def resolve_names(available: Sequence[str], requested: Iterable[str]) -> list[str]:
    """Resolve names against ``available`` and deduplicate them. Raise if any are missing."""
    resolved = {name: find_name(available, name) for name in requested}
    missing = [name for name, match in resolved.items() if match is None]
    if missing:
        raise SchemaMismatch(
            f"no column {', '.join(missing)} among {', '.join(available)}"
        )
    return list(dict.fromkeys(resolved.values()))
