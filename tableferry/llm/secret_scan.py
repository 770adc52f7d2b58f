"""Scan documents for credentials, including those inside nested encodings."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.llm.documents import select_id_and_text
from tableferry.llm.layers import DecodedText, decode_layer
from tableferry.llm.tasks import map_text_column, repartition_small_input

# Maps each kind to its regex and the minimum length of its last group (or full match, if none).
SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 16),
}
OPAQUE_KIND = "opaque"
KIND_ORDER = {kind: rank for rank, kind in enumerate([*SECRET_PATTERNS, OPAQUE_KIND])}

DECODED_CHARACTERS = 16 << 20
DECODED_PER_CHARACTER = 16
# Minimum cost per layer, so that the decoding allowance also bounds the number of layers.
LAYER_CHARACTERS = 128

FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    layers: list[str]


def scan_secrets(docs: DataFrame, allowance: int = DECODED_CHARACTERS) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``findings``, sorted by start, kind and end.

    A finding has a ``kind`` (``assign`` for a password or key assignment, ``access`` for a cloud
    access key, ``hex`` for a long hex string), a ``start`` and exclusive ``end`` in code points of
    the original text, and its encoding ``layers``, outermost first (empty for plain text). URL and
    Unicode escapes, base64 and compression are decoded in any order and to any depth, until no new
    text is produced. A secret in a compressed layer is reported with the span of the whole layer.

    To guard against decompression bombs, decoded output per text is limited to ``allowance``
    characters plus 16 times the text's length. Content over the limit is reported with the kind
    ``opaque`` rather than silently skipped.

    Null and empty texts have no findings, and long texts are scanned in full. Rows are scanned
    independently with no grouping, so null ids and duplicate rows are preserved. Other columns are
    ignored, and empty input produces empty output.
    """
    scan = partial(_scan_texts, allowance=allowance)
    findings = map_text_column(F.col("text"), scan, pa.list_(FINDING_TYPE))
    return repartition_small_input(select_id_and_text(docs)).select(
        "doc_id", findings.alias("findings")
    )


def find_secrets(text: str, allowance: int = DECODED_CHARACTERS) -> list[Finding]:
    """Find secrets in one text by breadth-first search over its encoding layers."""
    allowance += DECODED_PER_CHARACTER * len(text)
    findings: dict[tuple[int, int, int], Finding] = {}

    def add_finding(kind: str, layer: _Layer, start: int, end: int) -> None:
        start, end = layer.origin(start, end)
        key = start, KIND_ORDER[kind], end
        if key not in findings:
            findings[key] = Finding(
                kind, start, end, [step.encoding for step in layer.steps]
            )

    # A repeated (text, source span) means a cycle, or the same decodings in a different order.
    seen = {(text, (0, len(text)))}
    worklist = deque([_Layer(text, ())])
    while worklist:
        layer = worklist.popleft()
        for kind, start, end in _find_matches(layer.text):
            add_finding(kind, layer, start, end)
        for step in decode_layer(layer.text, allowance + 1):
            inner_layer = _Layer(step.text, (*layer.steps, step))
            if (
                not step.text
                or (key := (step.text, inner_layer.origin(0, len(step.text)))) in seen
            ):
                continue
            if len(step.text) > allowance:
                add_finding(OPAQUE_KIND, inner_layer, 0, len(step.text))
                continue
            allowance = max(0, allowance - max(len(step.text), LAYER_CHARACTERS))
            seen.add(key)
            worklist.append(inner_layer)
    return [findings[key] for key in sorted(findings)]


class _Layer(NamedTuple):
    text: str
    steps: tuple[DecodedText, ...]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """Map a span of this layer back to its source span in the original text."""
        for step in reversed(self.steps):
            start, end = step.locate(start, end)
        return start, end


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span()


def _scan_texts(texts: pa.Array, allowance: int) -> pa.Array:
    decoded = (text.decode(errors="replace") for text in texts.to_pylist())
    return pa.array(
        [find_secrets(text, allowance) for text in decoded], pa.list_(FINDING_TYPE)
    )
