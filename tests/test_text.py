"""Fuzz tests that check Spark's text parsers and writers against Python reference results.

All input lines are synthetic, and many are deliberately malformed.
"""

import json
import random
import re
from collections import Counter
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tableferry.functions.lines import CsvLayout, JsonLayout
from tableferry.operators.columns import cast_columns
from tableferry.operators.lines import ClassifiedLines
from tableferry.quality.profile import count_cast_losses, profile_json_fields
from tests.support import collect_multiset

LINE_FRAGMENTS = [
    *'ab ,""\\\t#\'{}:',
    "\x00",
    "\x1f",
    "\x85",
    "\u2028",
    "\ufeff",
    "🙂",
    "null",
]
JSON_VALUES = [
    "1",
    "-0",
    "1.0",
    "2e1",
    "9" * 30,
    '"1"',
    '""',
    '"}"',
    "true",
    "null",
    "[1]",
    "{}",
]
JSON_TYPE_NAMES = {str: "string", int: "integer", float: "number", bool: "boolean"}
JSON_TYPE_NAMES |= {dict: "object", list: "array", type(None): "null"}


@pytest.fixture
def chance():
    return random.Random(11)


def random_text(chance, fragments, max_fragments=4):
    return "".join(chance.choices(fragments, k=chance.randint(0, max_fragments)))


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_arbitrary_strings(
    spark, frame, target, chance, file_format
):
    def random_value():
        return chance.choice(
            [None, *[random_text(chance, [*LINE_FRAGMENTS, "\n", "\r"])] * 9]
        )

    rows = [(random_value(), random_value(), random_value()) for _ in range(5000)]
    target = replace(target, format=file_format)
    target.append(frame("a string, b string, c string", *rows))
    assert collect_multiset(target.read(spark)) == Counter(rows)


def test_csv_lines_are_parsed_or_rejected_by_field_count(frame, chance):
    def encode_field(field):
        should_quote = '"' in field or "," in field or chance.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if should_quote else field

    records = [
        [random_text(chance, LINE_FRAGMENTS) for _ in range(chance.randint(2, 4))]
        for _ in range(5000)
    ]
    lines = [",".join(map(encode_field, fields)) for fields in records]
    classified = ClassifiedLines(
        frame("line_text string", *lines), CsvLayout(["x", "y", "z"])
    )
    valid_records = [
        tuple(field or None for field in fields)
        for fields in records
        if len(fields) == 3
    ]
    assert collect_multiset(classified.records()) == Counter(valid_records)
    assert collect_multiset(classified.rejects()) == Counter(
        line for line, fields in zip(lines, records) if len(fields) != 3
    )


@pytest.fixture
def json_lines(chance):
    """Map each random line to its parsed object, or None if it is not exactly one JSON object."""
    records_by_line = {}
    for _ in range(5000):
        names = chance.sample(["n", "x", "other"], chance.randint(0, 3))
        line = (
            "{"
            + ", ".join(f'"{name}": {chance.choice(JSON_VALUES)}' for name in names)
            + "}"
        )
        if chance.random() < 0.6:
            offset = chance.randint(0, len(line))
            noise = random_text(chance, [*LINE_FRAGMENTS, *"0.e-+/"], 2)
            line = line[:offset] + noise + line[offset + chance.randint(0, 2) :]
        try:
            parsed = json.loads(line)
        except ValueError:
            parsed = None
        records_by_line[line] = parsed if isinstance(parsed, dict) else None
    return records_by_line


def test_json_line_loads_iff_it_is_single_object_matching_schema(frame, json_lines):
    def matches_schema(record):
        bigint_value = record.get("n")
        double_value = record.get("x")
        is_valid_bigint = bigint_value is None or (
            type(bigint_value) is int and -(2**63) <= bigint_value < 2**63
        )
        return is_valid_bigint and type(double_value) in (int, float, type(None))

    classified = ClassifiedLines(
        frame("line_text string", *json_lines), JsonLayout("n bigint, x double")
    )
    loaded = collect_multiset(
        classified.outcomes().filter("line_outcome = 'loaded'").select("line_text")
    )
    objects = {
        line: record for line, record in json_lines.items() if record is not None
    }
    assert loaded == Counter(
        line for line, record in objects.items() if matches_schema(record)
    )


def test_json_fields_are_counted_by_json_type(frame, json_lines):
    schema = "dataset string, file_name string, line_text string"
    lines_df = frame(schema, *((line, "", line) for line in json_lines))
    profile_df = profile_json_fields(lines_df, []).select(
        "dataset", "field_name", "json_type"
    )
    assert collect_multiset(profile_df) == Counter(
        (line, name, JSON_TYPE_NAMES[type(value)])
        for line, record in json_lines.items()
        for name, value in (record or {}).items()
    )


def test_casts_and_loss_counts_match_exact_arithmetic(frame, chance):
    def parse_decimal(text):
        decimal_match = re.fullmatch(r"\s*[+-]?\d+(\.\d+)?\s*", text, re.ASCII)
        return Decimal(text) if decimal_match else None

    def cast_decimal(number):
        rounded = (
            number
            if number is None
            else number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        return rounded if rounded is not None and abs(rounded) < 100 else None

    texts = [
        random_text(chance, [*"00459999..-+ \t\vx", "\x1f"], 8) for _ in range(20_000)
    ]
    texts = [text for text in texts if not re.search(r"(?<!\d)\.|\.(?!\d)", text)]
    df = frame("v string", *texts)
    column_types = {"v": "decimal(4,2)"}
    numbers = list(map(parse_decimal, texts))
    assert [row.v for row in cast_columns(df, column_types).collect()] == list(
        map(cast_decimal, numbers)
    )
    integer_parts = [None if number is None else int(number) for number in numbers]
    assert [
        row.v for row in cast_columns(df, {"v": "bigint"}).collect()
    ] == integer_parts

    counts_by_exactness = Counter(
        cast_decimal(n) == n for n in numbers if cast_decimal(n) is not None
    )
    expected_losses = (
        "v",
        0,
        len(texts) - counts_by_exactness.total(),
        counts_by_exactness[False],
        counts_by_exactness[True],
    )
    assert collect_multiset(count_cast_losses(df, column_types)) == {expected_losses: 1}
