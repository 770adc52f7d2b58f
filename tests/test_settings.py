"""Tests for settings precedence, placeholder substitution and list parsing."""

import pytest

from tableferry import FileSource, FileTarget, Settings, SettingsError
from tableferry.plans.launch import build_load, build_loads
from tableferry.plans.settings import parse_key_value_pairs


@pytest.mark.parametrize(
    "text, pairs",
    [
        ("", {}),
        ('"a=1, b = 2"', {"a": "1", "b": "2"}),
        ("amount=decimal(18,4),day=date", {"amount": "decimal(18,4)", "day": "date"}),
        ("sep=,,quote=", {"sep": ",", "quote": ""}),
        ("sep=\t", {"sep": "\t"}),
        (
            "url=jdbc:x://a,b/c?ssl=true,user=u",
            {"url": "jdbc:x://a,b/c?ssl=true", "user": "u"},
        ),
    ],
)
def test_parses_values_containing_commas_and_equals_signs(text, pairs):
    assert parse_key_value_pairs(text) == pairs


def test_later_layers_take_precedence():
    values = {
        "a": 1,
        "b": 1,
        "c": 1,
        "d": 1,
        "readerOptions": "b=2,c=2,d=2",
        "dwsVars": "c=3,d=3",
    }
    assert Settings({**values, "all": "#a##b##c##d#"}, "d=4")["all"] == "1234"


def test_placeholders_resolve_recursively_but_run_variables_are_literal():
    settings = Settings(
        {"outer": "<#inner#>", "inner": "#given#"}, {"given": r"$1\#outer#"}
    )
    assert settings["outer"] == r"<$1\#outer#>"


@pytest.mark.parametrize("values", [{"a": "#unknown#"}, {"a": "#b#", "b": "#a#"}])
def test_unknown_and_circular_placeholders_raise(values):
    with pytest.raises(SettingsError):
        Settings(values).text("a")


def test_substituted_value_is_not_split_into_pairs():
    assert Settings({"list": "note=#text#"}, {"text": "a,b=c"}).pairs("list") == {
        "note": "a,b=c"
    }


def test_password_containing_placeholder_syntax_is_preserved():
    # Dummy credentials for testing.
    settings = Settings(
        {"user": "loader", "readerOptions": "user=#user#,password=made#up#1"}
    )
    assert settings.options("readerOptions") == {
        "user": "loader",
        "password": "made#up#1",
    }


@pytest.mark.parametrize("read", [Settings.pairs, Settings.options])
@pytest.mark.parametrize(
    "text, pairs",
    [
        ("#col#=date", {"day": "date"}),
        ("a=b,#col#=d,x_#col#=#col#", {"a": "b", "day": "d", "x_day": "day"}),
        ("#conn#", {"url": "u", "user": "day"}),
        ('"a=b, #alias#,#none#,z=1"', {"a": "b", "url": "u", "user": "day", "z": "1"}),
        ("#given#", {"p": "#col#", "q": "2"}),
        ("hosts=a,#col#", {"hosts": "a,day"}),
    ],
)
def test_placeholders_expand_to_keys_values_and_whole_pairs(read, text, pairs):
    values = {"conn": "url=u,user=#col#", "alias": "#conn#", "none": "", "list": text}
    assert (
        read(Settings(values, {"col": "day", "given": "p=#col#,q=2"}), "list") == pairs
    )


@pytest.mark.parametrize("read", [Settings.pairs, Settings.options])
@pytest.mark.parametrize(
    "text", ["#unknown#=1", "a=b,#unknown#=1", "#unknown#", "a=b,#list#"]
)
def test_unresolved_key_or_list_placeholder_raises(read, text):
    with pytest.raises(SettingsError):
        read(Settings({"list": text}), "list")


def test_reader_options_from_placeholders_override_base_settings():
    values = {"a": 1, "b": 1, "readerOptions": "#conn#,#name#=3", "dwsVars": "name=b"}
    assert Settings({**values, "conn": "a=2", "all": "#a##b#"})["all"] == "23"


def test_blank_settings_are_treated_as_unset():
    blanks = dict.fromkeys(
        ["filterClause", "hashedKeyColumns", "hashedColumn", "writeMode"], " "
    )
    tables = {"sourceTable": "a", "targetTable": "b"}
    load = build_load(Settings({**blanks, **tables, "extractFilter": "k > 1"}))
    assert (load.row_filter, load.mode) == ("k > 1", "append")
    assert (load.delta.keys, load.delta.hash_column) == ((), "row_hash")


def test_each_listed_dataset_gets_its_own_path_target_and_overrides():
    values = {
        "dataSourceURI": "s3://in/",
        "targetURI": "/out",
        "dataSet": "overridden",
        "sourceDataSetList": "a, /b,",
        "extraDWSColumns": "origin=#dataSet#",
        "a.writeMode": "delta",
    }
    load_a, load_b = build_loads(Settings(values)).values()
    assert (load_a.source, load_a.target) == (
        FileSource("s3a://in/a"),
        FileTarget("/out/a"),
    )
    assert (load_b.source, load_b.target) == (
        FileSource("s3a://in/b"),
        FileTarget("/out/b"),
    )
    assert (load_a.mode, load_b.mode, load_a.constants) == (
        "delta",
        "append",
        {"origin": "a"},
    )


@pytest.mark.parametrize(
    "values",
    [
        {"sourceTable": ""},
        {"targetTable": ""},
        {"readerFormat": "csv"},
        {"writerFormat": "orc"},
        {"readerFormat": "rdbms"},
        {"inferTargetSchema": "yes"},
        {"srcToTgtColMap": "a"},
        {"targetBucketColumns": "k"},
        {"targetBucketColumns": "k", "targetBuckets": "0"},
    ],
)
def test_incomplete_or_invalid_settings_are_rejected(values):
    with pytest.raises(SettingsError):
        build_load(Settings({"sourceTable": "a", "targetTable": "b", **values}))
