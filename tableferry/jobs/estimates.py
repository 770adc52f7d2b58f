"""Estimates and trained models for load planning. All results are approximate."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tableferry.jobs.datasets import DELTA_KEYS
from tableferry.jobs.workspace import Workspace, union_with_label
from tableferry.quality.arrivals import forecast_volumes
from tableferry.quality.key_filter import KeyBloomFilter
from tableferry.quality.linkage import LinkModel, link_records
from tableferry.quality.sketches import (
    estimate_delta_size,
    find_heavy_hitters,
    split_points,
)

PERSON_COLUMNS = ["birth_date", "first_name", "last_name", "gender", "hire_date"]


def approx_delta_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each dataset's new key count, to choose between a delta load and a full reload."""
    workspace = Workspace(spark, data_dir)
    size_estimates = {
        dataset: estimate_delta_size(
            workspace.table(dataset), workspace.table(f"dw_{dataset}"), keys
        )
        for dataset, keys in DELTA_KEYS.items()
    }
    return union_with_label("dataset", size_estimates)


def approx_read_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the bounds that split pay lines into 16 balanced partitions for a parallel read."""
    pay_lines_df = Workspace(spark, data_dir).table("pay_lines")
    return union_with_label(
        "column_name",
        {c: split_points(pay_lines_df, c, 16) for c in ["line_id", "emp_no"]},
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a table's rows and cause data skew."""
    workspace = Workspace(spark, data_dir)
    table_keys = [("pay_lines", "emp_no"), ("dw_keyed_feed", "keycol")]
    hot_keys = {
        f"{table}.{key}": find_heavy_hitters(workspace.table(table), key)
        for table, key in table_keys
    }
    return union_with_label("key_column", hot_keys)


def approx_delta_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a Bloom filter of the warehouse's line IDs and detect new lines using only the filter."""
    workspace = Workspace(spark, data_dir)
    KeyBloomFilter.build(
        workspace.table("dw_pay_lines"), ["line_id"], workspace.path("known_lines")
    )
    return KeyBloomFilter.open(spark, workspace.path("known_lines")).probe(
        workspace.table("pay_lines")
    )


def extract_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily pay line counts per department and flag later extracts with low volume."""
    workspace = Workspace(spark, data_dir)
    return forecast_volumes(
        workspace.table("pay_lines"),
        workspace.table("departments"),
        group="dept_no",
        day="extract_date",
        train_through=dt.date(2024, 3, 21),
    )


def link_renumbered_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link source and target employees on non-key columns to find those whose ``emp_no`` changed."""
    workspace = Workspace(spark, data_dir)
    source_df = workspace.table("employees")
    target_df = workspace.table("dw_employees")
    model = LinkModel.fit(source_df, target_df, "emp_no", PERSON_COLUMNS)
    return link_records(source_df, target_df, "emp_no", model, matched="matched_emp_no")
