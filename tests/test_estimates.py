"""Validate estimates against exact counts and trained models against held-out data."""

import datetime as dt
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tableferry.jobs import estimates
from tableferry.jobs.datasets import DELTA_KEYS
from tableferry.quality.arrivals import forecast_volumes
from tableferry.quality.key_filter import KeyBloomFilter
from tableferry.quality.linkage import LinkModel, link_records
from tableferry.quality.sketches import (
    estimate_delta_size,
    find_heavy_hitters,
    split_points,
)
from tests.support import collect_multiset

LAST_TRAINING_DAY = dt.date(2024, 3, 21)


@pytest.fixture(params=["sample", "odd"])
def folder(request):
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return request.getfixturevalue("data_dir") / "sf0.1"


def read_table_rows(folder, table, columns=None):
    arrow_table = pq.read_table(folder / f"{table}.parquet", columns=columns)
    return list(zip(*arrow_table.to_pydict().values()))


def read_column_values(folder, table, column):
    return [value for (value,) in read_table_rows(folder, table, [column])]


def test_delta_size_estimates_are_within_two_percent(spark, folder):
    sizes = estimates.approx_delta_size(spark, str(folder)).collect()
    assert [row.dataset for row in sizes] == list(DELTA_KEYS)
    for name, *estimated in sizes:
        source_keys, target_keys = (
            set(read_table_rows(folder, t, DELTA_KEYS[name]))
            for t in (name, f"dw_{name}")
        )
        exact = [len(source_keys), len(target_keys), len(source_keys - target_keys)]
        assert estimated == pytest.approx(
            exact, abs=0.02 * len(source_keys | target_keys) + 1
        )


def test_read_bounds_are_column_values_within_rank_tolerance(spark, folder):
    bounds = estimates.approx_read_bounds(spark, str(folder)).collect()
    for column in ["line_id", "emp_no"]:
        values = sorted(
            v for v in read_column_values(folder, "pay_lines", column) if v is not None
        )
        splits = sorted(row[1:] for row in bounds if row.column_name == column)
        assert [split_index for split_index, _ in splits] == list(range(1, 16))
        assert splits == sorted(splits, key=lambda split: split[1])
        for split_index, bound in splits:
            low_rank = bisect_left(values, bound)
            high_rank = bisect_right(values, bound)
            tolerance = 0.005 * len(values) + 1
            assert low_rank < high_rank
            assert (
                low_rank - tolerance
                <= len(values) * split_index / 16
                <= high_rank + tolerance
            )


def test_hot_keys_include_all_frequent_and_no_rare_values(spark, folder):
    results = estimates.approx_hot_keys(spark, str(folder)).collect()
    for name in ["pay_lines.emp_no", "dw_keyed_feed.keycol"]:
        exact = Counter(
            v if v is None else str(v)
            for v in read_column_values(folder, *name.split("."))
        )
        hot_keys = {
            row.key_value: row.estimated_rows
            for row in results
            if row.key_column == name
        }
        total = exact.total()
        assert {
            value for value, count in exact.items() if count >= 0.01 * total
        } <= set(hot_keys)
        for value, estimated_count in hot_keys.items():
            assert exact[value] >= 0.005 * total >= abs(estimated_count - exact[value])


def test_finds_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(0, 200_000, 1, 4).selectExpr("if(id % 100 = 0, NULL, id) AS k")
    assert collect_multiset(find_heavy_hitters(df, "k")) == {(None, 2000): 1}


def test_bloom_filter_has_no_false_negatives(spark, folder):
    results = estimates.approx_delta_prefilter(spark, str(folder)).toArrow().to_pylist()
    source_counts = Counter(read_column_values(folder, "pay_lines", "line_id"))
    new_keys = set(source_counts) - set(
        read_column_values(folder, "dw_pay_lines", "line_id")
    )
    assert sorted((row["line_id"], row["source_rows"]) for row in results) == sorted(
        source_counts.items()
    )
    flagged_keys = {row["line_id"] for row in results if row["certainly_new"]}
    assert flagged_keys <= new_keys
    assert len(new_keys - flagged_keys) <= 0.005 * len(new_keys) + 1


def test_bloom_filter_casts_composite_keys_to_target_types(spark, frame, tmp_path):
    target_df = frame("a bigint, b string", (1, None), (None, "x"))
    KeyBloomFilter.build(target_df, ["a", "b"], str(tmp_path / "keys"))
    source_df = frame("a int, b string", (1, None), (None, "x"), (1, "x"))
    result_df = KeyBloomFilter.open(spark, str(tmp_path / "keys")).probe(source_df)
    assert collect_multiset(result_df) == Counter(
        [(1, None, 1, False), (None, "x", 1, False), (1, "x", 1, True)]
    )


def test_estimates_handle_empty_and_all_null_tables(frame, tmp_path):
    empty_df = frame("k bigint")
    null_df = frame("k bigint", None)
    assert collect_multiset(estimate_delta_size(empty_df, empty_df, ["k"])) == {
        (0, 0, 0): 1
    }
    assert collect_multiset(estimate_delta_size(null_df, empty_df, ["k"])) == {
        (1, 0, 1): 1
    }
    assert (
        collect_multiset(split_points(null_df, "k", 4))
        == collect_multiset(find_heavy_hitters(empty_df, "k"))
        == {}
    )
    empty_filter = KeyBloomFilter.build(empty_df, ["k"], str(tmp_path / "keys"))
    assert collect_multiset(empty_filter.probe(null_df)) == {(None, 1, True): 1}


@pytest.mark.parametrize("scale, share_of_baseline", [("sf0.001", 1.1), ("sf0.1", 0.5)])
def test_forecast_error_relative_to_mean_baseline(
    spark, data_dir, scale, share_of_baseline
):
    folder = data_dir / scale
    counts = Counter(read_table_rows(folder, "pay_lines", ["dept_no", "extract_date"]))
    days = {day for _, day in counts}
    train_days = {day for day in days if day <= LAST_TRAINING_DAY}
    departments = read_column_values(folder, "departments", "dept_no")
    mean = {
        d: sum(counts[d, day] for day in train_days) / len(train_days)
        for d in departments
    }

    forecast = estimates.extract_volume_forecast(spark, str(folder)).collect()
    actual = [
        (d, day, counts[d, day]) for d in departments for day in days - train_days
    ]
    assert sorted(row[:3] for row in forecast) == sorted(actual)
    assert all(
        row.is_short == (row.actual_rows < row.expected_rows / 2) for row in forecast
    )
    error = sum(abs(row.actual_rows - row.expected_rows) for row in forecast)
    assert error <= share_of_baseline * sum(
        abs(count - mean[d]) for d, _, count in actual
    )


def test_forecast_learns_weekly_seasonality_without_data_leakage(frame):
    def run_forecast(daily_counts, cutoff_day=9):
        rows = [
            (group, dt.date(2024, 1, day))
            for group, day, n in daily_counts
            for _ in range(n)
        ]
        df = frame("g string, day date", *rows)
        groups_df = frame("g string", "a", "idle")
        results = forecast_volumes(
            df, groups_df, "g", "day", dt.date(2024, 1, cutoff_day)
        ).collect()
        return {
            (row.g, row.day.day): (round(row.expected_rows, 9), row.is_short)
            for row in results
        }

    training = [("a", 1, 8), ("a", 2, 2), ("a", 8, 8), ("a", 9, 2), (None, 2, 50)]
    idle = {("idle", 15): (0, False), ("idle", 17): (0, False)}
    low_volume = [("a", 15, 3), ("other", 17, 1)]
    high_volume = [("a", 15, 90), ("a", 17, 90)]
    assert run_forecast(training + low_volume) == {
        ("a", 15): (8, True),
        ("a", 17): (5, True),
        **idle,
    }
    assert run_forecast(training + high_volume) == {
        ("a", 15): (8, False),
        ("a", 17): (5, False),
        **idle,
    }
    assert set(run_forecast(high_volume).values()) == {(0, False)}


def without_one(values):
    """Return leave-one-column-out blocking keys, skipping any with nulls, which never match."""
    blocking_keys = ((i, values[:i] + values[i + 1 :]) for i in range(len(values)))
    return {key for key in blocking_keys if None not in key[1]}


def test_links_target_employees_by_attributes(spark, folder):
    employees = {row[0]: row[1:] for row in read_table_rows(folder, "employees")}
    ids_by_attrs = defaultdict(list)
    for emp_no, attrs in employees.items():
        ids_by_attrs[attrs].append(emp_no)
    blocking_keys = set().union(*map(without_one, ids_by_attrs))

    linked_rows = estimates.link_renumbered_rows(spark, str(folder)).collect()
    assert Counter(row[:-1] for row in linked_rows) == Counter(
        set(read_table_rows(folder, "dw_employees"))
    )
    assert len({row[1:] for row in linked_rows}) == len(
        {row[1:-1] for row in linked_rows}
    )
    fuzzy_match_checks, non_match_checks = [], []
    for row in linked_rows:
        emp_no, attrs, matched_id = row[0], row[1:-1], row[-1]
        if len(ids_by_attrs.get(attrs, [])) == 1:
            assert [matched_id] == ids_by_attrs[attrs]
        elif (
            emp_no in employees
            and sum(a != b for a, b in zip(attrs, employees[emp_no])) == 1
        ):
            fuzzy_match_checks.append(matched_id == emp_no)
        elif emp_no not in employees and not without_one(attrs) & blocking_keys:
            non_match_checks.append(matched_id is None)
    assert sum(fuzzy_match_checks) >= 0.9 * len(fuzzy_match_checks)
    assert non_match_checks and all(non_match_checks)


def test_links_renumbered_records_absent_from_training_labels(frame):
    schema = "id int, a string, b string, c string"
    columns = ["a", "b", "c"]
    unique_rows = [(n, f"a{n}", f"b{n}", f"c{n % 5}") for n in range(100)]
    ambiguous_rows = [(200 + n, "same", "same", "same") for n in range(10)]
    held_out = {
        (901, "a1", "b1", "c1"): 1,
        (902, "a2", "edited", "c2"): 2,
        (None, None, "b3", "c3"): 3,
        (904, "a4", "edited", "edited"): None,
        (905, "same", "same", "same"): None,
        (None, None, None, None): None,
    }
    source_df = frame(schema, *unique_rows, *ambiguous_rows)
    target_df = frame(schema, *unique_rows[10:], *held_out)
    model = LinkModel.fit(source_df, target_df, "id", columns)
    linked_rows = link_records(source_df, target_df, "id", model, "match").collect()
    assert {
        row[:-1]: row.match for row in linked_rows if row[:-1] in held_out
    } == held_out
