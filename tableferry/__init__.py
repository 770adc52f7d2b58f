"""Full and incremental table loads between files, databases and warehouses, using Spark."""

from tableferry.connections import Database, Ranges, Warehouse
from tableferry.errors import (
    LoadError,
    SchemaMismatch,
    SettingsError,
    TargetExists,
    TargetMissing,
)
from tableferry.operators.delta import Delta
from tableferry.operators.watermark import Watermark
from tableferry.plans.job import IncompleteJob, JobReport, run_job
from tableferry.plans.launch import launch, run_settings
from tableferry.plans.load import Load, LoadResult, Mode, extract, run_load
from tableferry.plans.settings import Settings
from tableferry.sources import (
    CatalogSource,
    DatabaseSource,
    FileSource,
    Selection,
    Source,
    WarehouseSource,
)
from tableferry.targets import (
    CatalogTarget,
    DatabaseTarget,
    FileTarget,
    Target,
    warehouse_target,
)

__all__ = [
    "CatalogSource",
    "CatalogTarget",
    "Database",
    "DatabaseSource",
    "DatabaseTarget",
    "Delta",
    "FileSource",
    "FileTarget",
    "IncompleteJob",
    "JobReport",
    "Load",
    "LoadError",
    "LoadResult",
    "Mode",
    "Ranges",
    "SchemaMismatch",
    "Selection",
    "Settings",
    "SettingsError",
    "Source",
    "Target",
    "TargetExists",
    "TargetMissing",
    "Warehouse",
    "WarehouseSource",
    "Watermark",
    "extract",
    "launch",
    "run_job",
    "run_load",
    "run_settings",
    "warehouse_target",
]
