"""Flat ``name=value`` settings with layered overrides and runtime variable interpolation."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress

from pyspark.sql import SparkSession

from tableferry.errors import SettingsError
from tableferry.storage import read_text

_PLACEHOLDER = re.compile(r"#([A-Za-z_][\w.]*)#")
# Split on a comma only if another name= follows, so decimal(18,4) and sep=, stay intact.
_PAIR_SEPARATOR = re.compile(r",(?=\s*(?:[\w.$ -]|#[\w.]+#)+=)")
# A placeholder that is an entire list item may expand to any number of pairs.
_WHOLE_ITEM_PLACEHOLDER = re.compile(rf"(?:^|,)\s*{_PLACEHOLDER.pattern}\s*(?=,|$)")


def parse_key_value_pairs(text: str) -> dict[str, str]:
    """Parse ``a=1,b=2`` into a dict. The whole string may be wrapped in double quotes."""
    pairs = {}
    for pair in filter(str.strip, _PAIR_SEPARATOR.split(_strip_quotes(text))):
        name, separator, value = pair.partition("=")
        if not separator:
            raise SettingsError("expected name=value pairs separated by commas")
        pairs[name.strip()] = value.strip(" ")
    return pairs


def _strip_quotes(text: str) -> str:
    return text[1:-1] if len(text) > 1 and text[0] == text[-1] == '"' else text


def read_properties(spark: SparkSession, location: str) -> dict[str, str]:
    """Read a Java properties file, using Java's rules for escapes and line continuations."""
    try:
        text = read_text(spark, location)
    except OSError as error:
        raise SettingsError(f"cannot read the settings file '{location}'") from error
    properties = spark._jvm.java.util.Properties()
    properties.load(spark._jvm.java.io.StringReader(text))
    return dict(properties)


class Settings(Mapping[str, str]):
    """Layered settings in which any setting can be referenced as a variable.

    Precedence, from lowest to highest: ``values``, the pairs in ``readerOptions``, the pairs in
    ``dwsVars``, and the runtime ``variables``. Reading a setting resolves its ``#name#``
    placeholders; runtime variables are treated as literals. An unresolved placeholder raises an
    error, because leaving it in a filter could silently match no rows.
    """

    def __init__(
        self, values: Mapping[str, object], variables: Mapping[str, object] | str = ""
    ):
        if isinstance(variables, str):
            variables = parse_key_value_pairs(variables)
        self._variables = {name: str(value) for name, value in variables.items()}
        self._given = {name: str(value) for name, value in values.items()}
        self._values = {"dataSet": "", **self._given}
        # Ignore errors on the first pass: either layer may reference values defined by the other
        # or only in a dataset's own settings.
        for layer in ("dwsVars", "readerOptions"):
            with suppress(SettingsError):
                self._add_layer(layer)
        self._add_layer("dwsVars")

    def __getitem__(self, name: str) -> str:
        return self._resolve(name, ())

    def __contains__(self, name: object) -> bool:
        return name in self._variables or name in self._values

    def __iter__(self) -> Iterator[str]:
        return iter({**self._values, **self._variables})

    def __len__(self) -> int:
        return len({**self._values, **self._variables})

    def for_dataset(self, dataset: str) -> Settings:
        """Return the settings scoped to one dataset.

        ``#dataSet#`` resolves to the dataset name, and ``<dataset>.x`` overrides ``x``.
        """
        prefix = f"{dataset}."
        overrides = {
            k.removeprefix(prefix): v
            for k, v in self._given.items()
            if k.startswith(prefix)
        }
        return Settings(
            {**self._given, **overrides}, {**self._variables, "dataSet": dataset}
        )

    def text(self, *names: str) -> str | None:
        """Return the first non-blank value among the named settings, or ``None``."""
        return next(filter(None, (self.get(name, "").strip() for name in names)), None)

    def names(self, name: str, separator: str = ",") -> tuple[str, ...]:
        """Parse a setting as a delimited list, dropping blank items."""
        return tuple(filter(None, map(str.strip, self.get(name, "").split(separator))))

    def flag(self, name: str, default: bool = False) -> bool:
        value = (self.text(name) or str(default)).lower()
        if value not in ("true", "false"):
            raise SettingsError(f"{name} must be true or false")
        return value == "true"

    def count(self, name: str, default: int) -> int:
        value = self.text(name)
        if value is None:
            return default
        if not value.isdecimal() or int(value) < 1:
            raise SettingsError(f"{name} must be a whole number from 1 up")
        return int(value)

    def pairs(self, name: str) -> dict[str, str]:
        """Parse a setting as key-value pairs. Placeholders may supply keys, values or whole pairs.

        The list is split before keys and values are interpolated, so variables may contain commas.
        """
        return self._pairs(name, lambda value: self._fill(value, ()), ())

    def options(self, name: str) -> dict[str, str]:
        """Like :meth:`pairs`, but preserve an unknown ``#x#``, which may be part of a password."""

        def resolve_if_defined(match: re.Match) -> str:
            return self.get(match[1], match[0])

        options = self._pairs(
            name, lambda value: _PLACEHOLDER.sub(resolve_if_defined, value), ()
        )
        if name == "readerOptions":
            return {
                key: self._variables.get(key, value) for key, value in options.items()
            }
        return options

    def _add_layer(self, layer: str) -> None:
        for name, value in self._pairs(layer, str, ()).items():
            # A self-reference such as user=#user# inherits the earlier layer's value.
            if value != f"#{name}#":
                self._values[name] = value

    def _pairs(
        self, name: str, interpolate: Callable[[str], str], ref_chain: tuple[str, ...]
    ) -> dict[str, str]:
        if name in ref_chain:
            raise SettingsError(
                f"settings refer to each other in a circle: {', '.join(ref_chain)}"
            )
        if ref_chain and name in self._variables:
            return parse_key_value_pairs(self._variables[name])

        def parse_inline_pairs(part: str) -> dict[str, str]:
            return {
                self._fill(key, ()): interpolate(value)
                for key, value in parse_key_value_pairs(part).items()
            }

        text = _strip_quotes(self._raw(name))
        pairs = {}
        offset = 0
        for match in _WHOLE_ITEM_PLACEHOLDER.finditer(text):
            raw_value = self._raw(match[1]).strip()
            # Expand only placeholders that can hold pairs. Any other placeholder after a comma
            # is part of a value, as in a list of hosts.
            if match[1] in self and (
                not raw_value or "=" in raw_value or _PLACEHOLDER.fullmatch(raw_value)
            ):
                pairs |= parse_inline_pairs(text[offset : match.start()])
                pairs |= self._pairs(match[1], interpolate, (*ref_chain, name))
                offset = match.end()
            elif match.start() == offset:
                raise SettingsError(
                    f"the placeholder #{match[1]}# in {name} stands for no pairs"
                )
        return pairs | parse_inline_pairs(text[offset:])

    def _raw(self, name: str) -> str:
        return self._variables.get(name, self._values.get(name, ""))

    def _resolve(self, name: str, ref_chain: tuple[str, ...]) -> str:
        if name in self._variables:
            return self._variables[name]
        if name in ref_chain:
            raise SettingsError(
                f"settings refer to each other in a circle: {', '.join(ref_chain)}"
            )
        return self._fill(self._values[name], (*ref_chain, name))

    def _fill(self, text: str, ref_chain: tuple[str, ...]) -> str:
        def resolve_placeholder(match: re.Match) -> str:
            if match[1] not in self:
                raise SettingsError(f"no value for the placeholder {match[0]}")
            return self._resolve(match[1], ref_chain)

        return _PLACEHOLDER.sub(resolve_placeholder, text)
