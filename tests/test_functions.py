"""Tests for row hashing, casting, date parsing and column name resolution."""

import datetime as dt
import hashlib
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from tableferry import SchemaMismatch
from tableferry.functions.hashing import key_fingerprint
from tableferry.functions.names import find_name, resolve_names
from tableferry.operators.columns import (
    add_row_hash,
    cast_columns,
    parse_datetime_columns,
)


def hashes(df, columns=()):
    return [
        row.row_hash for row in add_row_hash(df, columns).select("row_hash").collect()
    ]


def values(df):
    return [row[0] for row in df.collect()]


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.integers(-(2**63), 2**63 - 1))
    )
)
def test_hash_is_sha256_of_length_prefixed_values(frame, rows):
    def compute_hash(row):
        text = "".join(
            "N" if value is None else f"{len(str(value))}:{value}" for value in row
        )
        return hashlib.sha256(text.encode()).hexdigest()

    assert hashes(frame("a string, b bigint", *rows)) == [
        compute_hash(row) for row in rows
    ]


@pytest.mark.parametrize(
    "schema, rows",
    [
        (
            "a string, b string",
            [("a", None), (None, "a"), ("", None), (None, None), ("N", "N")],
        ),
        (
            "a string, b string",
            [("ab", "c"), ("a", "bc"), ("1:a", ""), ("", "1:a"), ("abc", "")],
        ),
        ("a string", ["\u00e9", "e\u0301", "\u00c9", "\u00e9 ", "NULL", None]),
        (
            "a array<string>",
            [None, [], [None], [""], ["a", "b"], ["b", "a"], ["ab"], ["]"]],
        ),
        ("a array<array<int>>", [[[1], [2]], [[1, 2]], [[], [1, 2]], [None, [1, 2]]]),
        ("a struct<x:int,y:int>", [None, {}, {"x": 1}, {"y": 1}]),
        ("a map<string,int>", [None, [], [("a", None)], [("a", 1)], [("a1", None)]]),
        ("a binary", [None, b"", b"\xff", b"\xfe"]),
        (
            "a timestamp_ntz",
            [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, microsecond=1)],
        ),
    ],
)
def test_distinct_rows_have_distinct_hashes(frame, schema, rows):
    row_hashes = hashes(frame(schema, *rows, *rows))
    assert len(set(row_hashes)) == len(rows)
    assert row_hashes[: len(rows)] == row_hashes[len(rows) :]
    assert {len(row_hash) for row_hash in row_hashes} == {64}


@pytest.mark.parametrize(
    "schema, rows",
    [
        ("a double", [0.0, -0.0]),
        ("a map<string,int>", [[("x", 1), ("y", 2)], [("y", 2), ("x", 1)]]),
    ],
)
def test_equivalent_values_have_same_hash(frame, schema, rows):
    assert len(set(hashes(frame(schema, *rows)))) == 1


def test_timestamp_hash_ignores_session_time_zone(spark, conf):
    query = "SELECT timestamp_seconds(1710052200) AS moment"
    utc_hashes = hashes(spark.sql(query))
    conf("spark.sql.session.timeZone", "Asia/Kolkata")
    assert hashes(spark.sql(query)) == utc_hashes


def test_hash_uses_only_selected_columns_and_excludes_hash_column(frame):
    df = frame("k int, v string", (1, "a"), (1, "b"))
    assert len(set(hashes(df, ["K"]))) == 1
    assert hashes(add_row_hash(df)) == hashes(df)


def test_fingerprint_distinguishes_null_positions(frame):
    df = frame("a int, b int", (1, None), (None, 1))
    assert df.select(key_fingerprint(["a", "b"])).distinct().count() == 2


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "ddl, readable, unreadable",
    [
        (
            "bigint",
            {" +7\t": 7, "007": 7, "-1.9": -1, "9223372036854775807.9": 2**63 - 1},
            [None, "", " ", "7x", "1.2.3", "1 000", "٧", "\x007", str(2**63)],
        ),
        (
            "decimal(4,2)",
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "0" * 50 + "1": Decimal(1),
            },
            [None, "", "99.995", "1,5", "NaN", "9" * 50],
        ),
        (
            "boolean",
            {" YES ": True, "t": True, "0": False, "No": False},
            [None, "", "on", "2"],
        ),
    ],
)
def test_invalid_strings_are_cast_to_null(frame, conf, ansi, ddl, readable, unreadable):
    conf("spark.sql.ansi.enabled", ansi)
    cast_df = cast_columns(frame("v string", *readable, *unreadable), {"v": ddl})
    assert values(cast_df) == [*readable.values(), *[None] * len(unreadable)]


def test_cast_overflow_returns_null_instead_of_wrapping(frame):
    assert values(cast_columns(frame("v bigint", 2**40, 5), {"v": "int"})) == [None, 5]


def test_strict_cast_accepts_null_and_rejects_invalid_values(frame):
    assert values(cast_columns(frame("v string", "1", None), {"v": "int"}, True)) == [
        1,
        None,
    ]
    with pytest.raises(SparkRuntimeException, match="a value of v does not fit"):
        cast_columns(frame("v string", "x"), {"v": "int"}, strict=True).collect()


def test_date_parsing_requires_exact_pattern_match(frame):
    invalid = [
        None,
        "",
        "1/02/2024",
        "30/02/2024",
        "29/02/2023",
        " 01/02/2024",
        "01/02/2024\n",
    ]
    invalid += [
        "01/02/24",
        "01/02/+2024",
        "01/13/2024",
        "01/02/0000",
        "01/02/2024 10:00",
    ]
    parsed_df = parse_datetime_columns(
        frame("v string", "29/02/2024", *invalid), {"V": "dd/MM/yyyy"}
    )
    assert values(parsed_df) == [dt.date(2024, 2, 29), *[None] * len(invalid)]


def test_timestamp_ntz_parsing_ignores_dst(frame, conf):
    conf("spark.sql.session.timeZone", "America/New_York")
    df = frame("v string", "2024/03/10 02:30:00", "2024/03/10 24:00:00")
    parsed_df = parse_datetime_columns(df, {"v": "yyyy/MM/dd HH:mm:ss"})
    assert values(parsed_df) == [dt.datetime(2024, 3, 10, 2, 30), None]


@pytest.mark.parametrize(
    "pattern, text, kind, shown",
    [
        ("d MMM yyyy", "5 Mar 2024", "date", "2024-03-05"),
        ("yyyyMMdd'T'HHmm", "20240305T0130", "timestamp_ntz", "2024-03-05 01:30:00"),
        (
            "yyyy-MM-dd HH:mmXXX",
            "2024-03-05 01:30+01:00",
            "timestamp",
            "2024-03-05 00:30:00",
        ),
    ],
)
def test_datetime_type_is_inferred_from_pattern(frame, pattern, text, kind, shown):
    parsed_df = parse_datetime_columns(frame("v string", text), {"v": pattern})
    assert parsed_df.dtypes == [("v", kind)]
    assert values(parsed_df.selectExpr("string(v)")) == [shown]


def test_name_resolution_is_case_insensitive_and_prefers_exact_match():
    assert find_name(["id", "ID"], "ID") == "ID"
    assert resolve_names(["Id", "v"], ["ID", "id", "V"]) == ["Id", "v"]
    with pytest.raises(SchemaMismatch, match="no column x"):
        resolve_names(["id"], ["x"])
