"""Tests that compare candidate key profiling with a pure Python reference implementation."""

import random
from collections import defaultdict

import pytest

from tableferry.quality.keys import profile_key_uniqueness
from tests.support import collect_multiset, get_physical_plan

SCHEMA = "id int, `a.b` string, amount int"
COLUMN_POSITIONS = {"id": 0, "a.b": 1, "amount": 2}
CANDIDATE_KEYS = {
    "single": ["id"],
    "pair": ["id", "a.b"],
    "the same pair": ["a.b", "ID"],
    "with the value": ["a.b", "amount"],
}


def expected_key_stats(rows, key_columns):
    amounts_by_key = defaultdict(list)
    for row in rows:
        amounts_by_key[
            tuple(row[COLUMN_POSITIONS[name.lower()]] for name in key_columns)
        ].append(row[-1])
    return (
        len(amounts_by_key),
        sum(len(values) > 1 for values in amounts_by_key.values()),
        sum(len(set(values)) > 1 for values in amounts_by_key.values()),
        max(map(len, amounts_by_key.values()), default=0),
        sum(len(values) for key, values in amounts_by_key.items() if None in key),
    )


@pytest.mark.parametrize("count", [0, 1, 80])
def test_profiles_all_candidate_keys_in_one_scan(frame, as_files, count):
    rng = random.Random(count)
    choices = [None, *range(20)], [None, "", "x"], [None, 1, 2]
    rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
    report_df = profile_key_uniqueness(
        as_files(frame(SCHEMA, *rows)), CANDIDATE_KEYS, "amount"
    )
    assert collect_multiset(report_df) == {
        (name, *expected_key_stats(rows, key)): 1
        for name, key in CANDIDATE_KEYS.items()
    }
    assert get_physical_plan(report_df).count("ReadSchema") == 1
