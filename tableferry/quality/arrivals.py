"""Arrival lag and row volume checks for extracts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import column, columns
from tableferry.scratch import Scratch

# An extract is flagged as low-volume if it has less than this fraction of its expected rows.
LOW_VOLUME_RATIO = 0.5


def compute_arrival_lags(
    df: DataFrame, keys: Sequence[str], changed_col: str, delivered_col: str
) -> DataFrame:
    """Return a histogram of the days between each record version's change and first delivery.

    ``covered_share`` is the fraction of versions that a lookback of ``lag_days`` would capture.
    """
    first_deliveries_df = (
        df.filter(column(changed_col).isNotNull())
        .groupBy(*columns([*keys, changed_col]))
        .agg(F.min(column(delivered_col)).alias("_first"))
    )
    lag = F.datediff("_first", column(changed_col).cast("date")).alias("lag_days")
    histogram_df = first_deliveries_df.groupBy(lag).agg(
        F.count("*").alias("version_count")
    )
    # The histogram has only one row per lag, so an unpartitioned window is safe.
    running_window = Window.orderBy("lag_days").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_sum = F.sum("version_count")
    return histogram_df.withColumn(
        "covered_share",
        version_sum.over(running_window) / version_sum.over(full_window),
    )


def control_totals(
    df: DataFrame,
    by: Sequence[str],
    changed_col: str,
    delivered_col: str,
    amount_col: str,
) -> DataFrame:
    """Return the row count, total amount and late row count per change date and group.

    A row is late if it was delivered more than one day after its change.
    """
    change_day = column(changed_col).cast("date")
    total_type = df.select(F.sum(column(amount_col))).schema[0].dataType
    return df.groupBy(change_day.alias("change_day"), *columns(by)).agg(
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(column(amount_col)), F.lit(0).cast(total_type)).alias(
            "total_amount"
        ),
        F.count_if(F.datediff(column(delivered_col), change_day) > 1).alias(
            "late_rows"
        ),
    )


def forecast_volumes(
    df: DataFrame, groups_df: DataFrame, group: str, day: str, train_through: dt.date
) -> DataFrame:
    """Forecast daily row counts per group after ``train_through`` and flag low-volume extracts.

    The forecast is the group's mean over the training days times a weekday factor.
    The factors are pooled across groups, which keeps them stable for groups with few rows.
    ``groups_df`` must list each group once, so that a group with no rows on a day is detected.
    """
    daily_df = df.groupBy(
        column(group).alias("group"), column(day).alias("day")
    ).count()
    counts_df, _ = Scratch(df.sparkSession).store(daily_df)
    group_keys_df = groups_df.select(column(group).alias("group"))
    in_training = F.col("day") <= F.lit(train_through)

    # Safe to collect into an array: it has one entry per day, regardless of the row count.
    calendar_df = _compute_weekday_factors(counts_df, group_keys_df, in_training).agg(
        F.collect_list(F.struct("*"))
    )
    group_days_df = group_keys_df.withColumn("days", calendar_df.scalar()).select(
        "group", F.inline("days")
    )
    actual = F.coalesce("count", F.lit(0))
    group_mean = F.avg(F.when(in_training, actual)).over(Window.partitionBy("group"))
    expected = F.coalesce(group_mean, F.lit(0.0)) * F.col("factor")
    return (
        group_days_df.join(counts_df, ["group", "day"], "left")
        .select(
            "group", "day", actual.alias("actual_rows"), expected.alias("expected_rows")
        )
        .filter(~in_training)
        .withColumn(
            "is_short", F.col("actual_rows") < LOW_VOLUME_RATIO * F.col("expected_rows")
        )
        .withColumnsRenamed({"group": group, "day": day})
    )


def _compute_weekday_factors(
    counts_df: DataFrame, group_keys_df: DataFrame, in_training: Column
) -> DataFrame:
    """Return each day's ``factor``: its weekday's mean training volume over the training mean."""
    daily_volume_df = (
        counts_df.join(group_keys_df.withColumn("listed", F.lit(True)), "group", "left")
        .groupBy("day")
        .agg(
            F.sum(F.when(F.col("listed"), F.col("count")).otherwise(0)).alias("volume")
        )
    )
    training_mean = F.avg(F.when(in_training, F.col("volume")))
    weekday_mean = training_mean.over(Window.partitionBy(F.dayofweek("day")))
    factor = F.try_divide(weekday_mean, daily_volume_df.agg(training_mean).scalar())
    return daily_volume_df.select("day", F.coalesce(factor, F.lit(1.0)).alias("factor"))
