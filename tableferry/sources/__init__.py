"""Data sources for loads: files, the Spark catalog, relational databases and cloud warehouses."""

from tableferry.sources.base import Selection, Source
from tableferry.sources.catalog import CatalogSource
from tableferry.sources.database import DatabaseSource
from tableferry.sources.files import FileSource
from tableferry.sources.warehouse import WarehouseSource

__all__ = [
    "CatalogSource",
    "DatabaseSource",
    "FileSource",
    "Selection",
    "Source",
    "WarehouseSource",
]
