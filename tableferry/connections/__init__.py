"""Connections to external systems that can be used as either a source or a target."""

from tableferry.connections.database import Database
from tableferry.connections.splits import Ranges
from tableferry.connections.warehouse import Warehouse

__all__ = ["Database", "Ranges", "Warehouse"]
