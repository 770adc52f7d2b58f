"""Tests for renaming, casting, adding and flattening columns, and for schema conformance."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from tableferry import SchemaMismatch
from tableferry.operators.columns import (
    add_constant_columns,
    add_row_hash,
    cast_columns,
    conform_to_schema,
    flatten,
    parse_datetime_columns,
    rename_columns,
)
from tests.support import collect_multiset


def test_rename_can_swap_column_names(frame):
    df = frame("a int, b int, c int", (1, 2, 3))
    renamed_df = rename_columns(df, {"A": "b", "b": "a", "x": "y"})
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c": 3}


def test_rename_rejects_column_name_collision(frame):
    with pytest.raises(SchemaMismatch):
        rename_columns(frame("a int, b int"), {"a": "B"})


def test_cast_preserves_column_order_and_uses_mapping_case(frame):
    cast_df = cast_columns(frame("a string, b string"), {"A": "int", "unknown": "date"})
    assert cast_df.dtypes == [("A", "int"), ("b", "string")]


def test_datetime_parsing_skips_date_typed_and_missing_columns(frame):
    df = frame("day date, stamp int", (dt.date(2024, 1, 2), 20240103))
    parsed_df = parse_datetime_columns(
        df, {"day": "dd/MM/yyyy", "stamp": "yyyyMMdd", "other": "yyyy"}
    )
    assert tuple(parsed_df.first()) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3))


def test_column_names_support_dots_spaces_and_backticks(frame):
    df = frame("`a.b` string, `c d` string, `e``f` int", ("1", "02/01/2024", 3))
    df = parse_datetime_columns(cast_columns(df, {"a.b": "int"}), {"c d": "dd/MM/yyyy"})
    df = add_row_hash(add_constant_columns(df, {"g.h": "x"}), name="i.j")
    assert df.columns == ["a.b", "c d", "e`f", "g.h", "i.j"]
    assert df.first()[:4] == (1, dt.date(2024, 1, 2), 3, "x")


def test_conform_uses_target_column_order_case_and_types(frame):
    df = frame(
        "extra int, at timestamp_ntz, ID string", (0, dt.datetime(2024, 1, 2, 23), "7")
    )
    schema = StructType.fromDDL("id bigint, batch string, at date")
    assert conform_to_schema(df, schema).dtypes == [
        ("id", "bigint"),
        ("batch", "string"),
        ("at", "date"),
    ]
    assert tuple(conform_to_schema(df, schema).first()) == (
        7,
        None,
        dt.date(2024, 1, 2),
    )
    assert conform_to_schema(df, schema, fill_missing=False).columns == ["id", "at"]


def test_conform_raises_on_cast_overflow(frame):
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        conform_to_schema(
            frame("id bigint", 2**40), StructType.fromDDL("id int")
        ).collect()


def test_flatten_preserves_rows_with_null_or_empty_arrays(frame):
    df = frame(
        "id int, home struct<place:struct<city:string>>, jobs array<struct<dept:string>>",
        (1, {"place": {"city": "X"}}, [{"dept": "a"}, None]),
        (2, None, []),
        (3, {}, None),
    )
    flattened_df = flatten(df, "jobs", "job_no")
    assert flattened_df.columns == ["id", "city", "job_no", "dept"]
    expected = [
        (1, "X", 1, "a"),
        (1, "X", 2, None),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert collect_multiset(flattened_df) == Counter(expected)
