"""Decode one layer of encoded content in a text and map decoded spans back to their source.

Decoded bytes are represented as Latin-1 text (one character per byte), so no data is lost if the
payload turns out to be compressed.
"""

from __future__ import annotations

import binascii
import bz2
import io
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import zstandard

Decoder = Callable[[str], str]
Locator = Callable[[int, int], tuple[int, int]]

PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
# Matches numeric escapes, full-width forms, zero-width characters and UTF-16 null bytes.
UNICODE_ESCAPE = re.compile(
    r"[\\&%\uff01-\uff5e\u200b-\u200d\u2060\ufeff\x00]"
    r"(?:(?<=\\)(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5}|u\{[0-9A-Fa-f]{1,5}\})"
    r"|(?<=&)#(?:[xX][0-9A-Fa-f]{1,5}|[0-9]{1,6});|(?<=%)u[0-9A-Fa-f]{4}|(?<![\\&%]))"
)
# Matches standard or URL-safe base64 of at least 16 bytes, optionally wrapped across long lines.
BASE64_PATTERN = re.compile(r"[\w+/-]{22,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*", re.ASCII)
URL_SAFE_TO_STANDARD = str.maketrans("-_", "+/")
LINE_BREAK = re.compile(r"\r?\n")
# Matches the UTF-8 byte sequences of full-width forms and zero-width characters.
UTF8_SEQUENCE_PATTERN = re.compile(
    r"\xef[\xbb-\xbd][\x80-\xbf]|\xe2[\x80\x81][\x80-\xbf]"
)
PRINTABLE_RUN_PATTERN = re.compile(
    rf"(?:[\x20-\x7e]\x00?|{UTF8_SEQUENCE_PATTERN.pattern}){{16}}"
)


def _decompress_zstd(data: bytes, limit: int) -> bytes:
    return zstandard.ZstdDecompressor().stream_reader(io.BytesIO(data)).read(limit)


# Maps each codec to its magic numbers and a decompressor that returns at most `limit` bytes.
COMPRESSION_CODECS: dict[str, tuple[tuple[str, ...], Callable[[bytes, int], bytes]]] = {
    "gzip": (
        ("\x1f\x8b",),
        lambda data, limit: zlib.decompressobj(31).decompress(data, limit),
    ),
    "zlib": (
        ("x\x01", "x^", "x\x9c", "x\xda"),
        lambda data, limit: zlib.decompressobj().decompress(data, limit),
    ),
    "bzip2": (
        ("BZh",),
        lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    ),
    "xz": (
        ("\xfd7zXZ",),
        lambda data, limit: lzma.LZMADecompressor().decompress(data, limit),
    ),
    "zstd": (("(\xb5/\xfd",), _decompress_zstd),
}
MAGIC_NUMBERS = tuple(
    magic for magics, _ in COMPRESSION_CODECS.values() for magic in magics
)


class DecodedText(NamedTuple):
    """A decoded text. ``locate`` maps a decoded span to its span in the encoded source."""

    encoding: str
    text: str
    locate: Locator


def decode_layer(text: str, limit: int) -> Iterator[DecodedText]:
    """Yield every result of one decoding step, capping decompressed output at ``limit`` bytes."""
    yield from _unescape("url", text, PERCENT_ESCAPE, _decode_escape)
    yield from _unescape("unicode", text, UNICODE_ESCAPE, _decode_escape)
    if "\xef" in text or "\xe2" in text:
        yield from _unescape(
            "utf-8",
            text,
            UTF8_SEQUENCE_PATTERN,
            lambda seq: seq.encode("latin-1").decode(),
        )
    for match in BASE64_PATTERN.finditer(text):
        if "\n" in match[0]:
            yield _replace_escapes(
                "wrapped", text, *match.span(), LINE_BREAK, lambda _: ""
            )
        else:
            yield from _decode_base64(match[0], match.start())
    if text.startswith(MAGIC_NUMBERS):
        yield from _decompress(text, limit)


def _decode_escape(escape: str) -> str:
    if len(escape) == 1:
        return unicodedata.normalize("NFKC", escape) if escape.isprintable() else ""
    digits = escape.strip("\\%&#xXuU{};")
    return chr(int(digits, 10 if escape[1] == "#" and escape[2].isdigit() else 16))


def _unescape(
    encoding: str, text: str, escape: re.Pattern, decode: Decoder
) -> Iterator[DecodedText]:
    """Decode each line containing escapes in full, since a secret may be only partially escaped."""
    stop = 0
    while match := escape.search(text, stop):
        start = text.rfind("\n", 0, match.start()) + 1
        stop = text.find("\n", match.end()) + 1 or len(text)
        yield _replace_escapes(encoding, text, start, stop, escape, decode)


def _replace_escapes(
    encoding: str, text: str, start: int, stop: int, escape: re.Pattern, decode: Decoder
) -> DecodedText:
    """Replace each escape with at most one character, tracking decoded and source offsets."""
    parts = []
    decoded_offsets = [0]
    source_offsets = [start]
    escape_lengths = {}
    for match in escape.finditer(text, start, stop):
        parts.append(text[source_offsets[-1] : match.start()] + decode(match[0]))
        decoded_offsets.append(decoded_offsets[-1] + len(parts[-1]))
        source_offsets.append(match.end())
        escape_lengths[match.start()] = len(match[0])

    def to_source_offset(position: int) -> int:
        index = bisect_right(decoded_offsets, position) - 1
        return source_offsets[index] + position - decoded_offsets[index]

    def locate(span_start: int, span_stop: int) -> tuple[int, int]:
        last_offset = to_source_offset(span_stop - 1)
        return to_source_offset(span_start), last_offset + escape_lengths.get(
            last_offset, 1
        )

    return DecodedText(
        encoding, "".join(parts) + text[source_offsets[-1] : stop], locate
    )


def _decode_base64(blob: str, start: int) -> Iterator[DecodedText]:
    """Decode base64 at all four alignments, since the blob may include a prefix such as a path."""
    for shift in range(4):
        encoded = blob[shift:].translate(URL_SAFE_TO_STANDARD)
        data = binascii.a2b_base64(
            (encoded[:-1] if len(encoded) % 4 == 1 else encoded) + "=="
        )
        text = data.decode("latin-1")
        if text.startswith(MAGIC_NUMBERS) or PRINTABLE_RUN_PATTERN.search(text):
            yield DecodedText("base64", text, _make_base64_locator(start + shift))


def _make_base64_locator(start: int) -> Locator:
    return lambda span_start, span_stop: (
        start + 4 * span_start // 3,
        start - (-4 * span_stop // 3),
    )


def _decompress(text: str, limit: int) -> Iterator[DecodedText]:
    size = len(text)
    for name, (magics, decompress) in COMPRESSION_CODECS.items():
        if text.startswith(magics):
            try:
                data = decompress(text.encode("latin-1"), limit)
            except (
                ValueError,
                OSError,
                zlib.error,
                lzma.LZMAError,
                zstandard.ZstdError,
            ):
                # The magic number was a false positive, or the stream is corrupt.
                continue
            yield DecodedText(
                name, data.decode("latin-1"), lambda span_start, span_stop: (0, size)
            )
