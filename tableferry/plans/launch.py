"""Build and run a job from its settings. See the README for the full list of settings."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from tableferry.connections import Database, Warehouse
from tableferry.connections.warehouse import CONNECTOR
from tableferry.errors import SettingsError
from tableferry.operators.delta import Delta
from tableferry.operators.watermark import Watermark
from tableferry.plans.job import JobReport, run_job
from tableferry.plans.load import Load, Mode
from tableferry.plans.settings import Settings, read_properties
from tableferry.sources import (
    CatalogSource,
    DatabaseSource,
    FileSource,
    Selection,
    Source,
    WarehouseSource,
)
from tableferry.storage import join_uri
from tableferry.targets import (
    CatalogTarget,
    DatabaseTarget,
    FileTarget,
    Target,
    warehouse_target,
)

log = logging.getLogger(__name__)

# Values of readerFormat and writerFormat that are not file formats.
DATABASE_FORMATS = {"rdbms", "jdbc"}
WAREHOUSE_FORMATS = {"snowflake", CONNECTOR}
CATALOG_FORMAT = "catalog"
TABLE_FORMATS = {*DATABASE_FORMATS, *WAREHOUSE_FORMATS, CATALOG_FORMAT}


def launch(
    spark: SparkSession,
    settings_file: str,
    variables: Mapping[str, object] | str = "",
    overlays: Sequence[str] = (),
) -> JobReport:
    """Run the job defined in a properties file.

    ``variables`` are runtime variables, given as ``name=value,...`` or a mapping. ``overlays``
    are additional properties files that override ``settings_file``, such as a mounted secret.
    """
    properties: dict[str, str] = {}
    for location in [settings_file, *overlays]:
        properties.update(read_properties(spark, location))
    return run_settings(spark, Settings(properties, variables))


def run_settings(spark: SparkSession, settings: Settings) -> JobReport:
    """Run the job defined by ``settings``. All settings are validated before any write."""
    if settings.text("encryptedConfig") and settings.text("encryptedConfigKey"):
        raise SettingsError(
            "encrypted settings are not read; pass them decrypted, as an overlay"
        )
    if settings.flag("sendMailFlag"):
        log.warning(
            "no mail is sent on failure; let the scheduler act on the exit code"
        )
    return run_job(
        spark,
        build_loads(settings),
        parallelism=settings.count("extractionParallelism", 1),
        journal=settings.text("journalURI"),
        count_source=settings.flag("countSourceRows"),
    )


def build_loads(settings: Settings) -> dict[str, Load]:
    """Build one load per dataset, keyed by dataset name or, if unnamed, by target table."""
    if datasets := settings.names("sourceDataSetList"):
        return {
            dataset: build_load(settings.for_dataset(dataset)) for dataset in datasets
        }
    return {
        settings.text("dataSet", "targetTable", "targetSfTable")
        or "load": build_load(settings)
    }


def build_load(settings: Settings) -> Load:
    """Build the load for a single dataset from its ``settings``."""
    watermark_col = settings.text("watermarkColumn")
    return Load(
        source=build_source(settings),
        target=build_target(settings),
        mode=settings.text("writeMode") or Mode.APPEND,
        row_filter=settings.text("filterClause", "extractFilter"),
        formats=settings.pairs("srcFormats"),
        renames=settings.pairs("srcToTgtColMap"),
        constants=settings.pairs("extraDWSColumns"),
        casts=settings.pairs("tgtDataTypeMap"),
        strict_casts=settings.flag("strictCasts"),
        watermark=(
            Watermark(watermark_col, settings.text("watermarkLookBack"))
            if watermark_col
            else None
        ),
        delta=build_delta(settings),
        version=settings.names("versionColumns"),
        trim_to_target=settings.flag("inferTargetSchema"),
        widen_target=settings.flag("widenTarget"),
        drop_repeats=settings.flag("dropRepeats"),
    )


def build_delta(settings: Settings) -> Delta:
    return Delta(
        keys=settings.names("hashedKeyColumns"),
        hashed=settings.names("hashedValueColumns"),
        hash_column=settings.text("hashedColumn") or "row_hash",
        order_by=settings.text("hashTargetOrderQualifier", "targetOrderColumn"),
        target_filter=settings.text("targetFilter"),
        trust_stored_hash=settings.flag("trustStoredHash", default=True),
    )


def build_source(settings: Settings) -> Source:
    options = settings.options("readerOptions")
    options.pop("path", None)
    dataset = settings.text("dataSet") or ""
    base_uri = settings.text("dataSourceURI")
    path = join_uri(base_uri, dataset) if base_uri else settings.text("path")
    source_format = _resolve_format(settings.text("readerFormat"), path)

    if source_format not in TABLE_FORMATS:
        if not path:
            raise SettingsError(
                f"a source of {source_format} files needs dataSourceURI or path"
            )
        return FileSource(path, source_format, options, settings.text("sourceColumns"))

    selection = Selection(
        table=settings.text("sourceTable") or dataset,
        function=settings.text("sourceTableFunction"),
        sql_file=settings.text("sqlFile"),
        parameters=settings,
    )
    if source_format in WAREHOUSE_FORMATS:
        # Accept the misspelled "sourcet..." keys because existing settings files use them.
        warehouse = Warehouse(
            options,
            settings.text("sourceSfDatabase", "sourceDatabase"),
            settings.text("sourceSfSchema", "sourcetSfSchema", "sourceSchema"),
            settings.text("sourceSfWarehouse", "sourcetSfWarehouse", "sourceWarehouse"),
        )
        return WarehouseSource(warehouse, selection)
    namespace = settings.text("sourceDatabase"), settings.text("sourceSchema")
    if source_format in DATABASE_FORMATS:
        predicates = settings.names("readPredicates", separator=";")
        return DatabaseSource(
            Database(options, *namespace), selection, predicates=predicates
        )
    return CatalogSource(selection, ".".join(filter(None, namespace)))


def build_target(settings: Settings) -> Target:
    options = settings.options("writerOptions")
    table = settings.text("targetTable", "targetSfTable", "dataSet")
    base_uri = settings.text("targetURI")
    path = options.pop("path", None)
    target_format = _resolve_format(settings.text("writerFormat"), path or base_uri)
    if not table and (target_format in TABLE_FORMATS or not path):
        raise SettingsError(
            "name a target: targetTable, or datasets to name the targets after"
        )
    if base_uri and not path:
        path = join_uri(base_uri, table)
    namespace = settings.text("targetDatabase"), settings.text("targetSchema")
    partition_by = settings.names("targetPartitionColumns")

    if target_format in DATABASE_FORMATS:
        use_staging = settings.flag("useStagingTable", default=True)
        return DatabaseTarget(Database(options, *namespace), table, use_staging)
    if target_format in WAREHOUSE_FORMATS:
        warehouse = Warehouse(
            options,
            settings.text("targetSfDatabase", "targetDatabase"),
            settings.text("targetSfSchema", "targetSchema"),
            settings.text("targetSfWarehouse", "targetWarehouse"),
        )
        return warehouse_target(warehouse, settings.text("targetSfTable") or table)
    if target_format == CATALOG_FORMAT:
        return CatalogTarget(
            ".".join(filter(None, [*namespace, table])),
            {**options, "path": path} if path else options,
            partition_by,
            settings.names("targetBucketColumns"),
            settings.count("targetBuckets", 0),
        )
    if not path:
        raise SettingsError(
            f"a target of {target_format} files needs targetURI or the writer option path"
        )
    gather = settings.flag("gatherFiles")
    keep_replaced = settings.flag("keepReplacedFiles", default=True)
    return FileTarget(path, target_format, options, partition_by, gather, keep_replaced)


def _resolve_format(format_name: str | None, path: str | None) -> str:
    """Return the lowercased format, defaulting to Parquet if there is a path, else the catalog."""
    return format_name.lower() if format_name else "parquet" if path else CATALOG_FORMAT
