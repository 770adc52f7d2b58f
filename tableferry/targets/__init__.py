"""Load targets: files, the Spark catalog, relational databases and cloud warehouses."""

from tableferry.targets.base import Target
from tableferry.targets.catalog import CatalogTarget
from tableferry.targets.database import DatabaseTarget
from tableferry.targets.files import FileTarget
from tableferry.targets.warehouse import warehouse_target

__all__ = [
    "CatalogTarget",
    "DatabaseTarget",
    "FileTarget",
    "Target",
    "warehouse_target",
]
