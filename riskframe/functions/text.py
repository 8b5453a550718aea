"""Parsing of numeric ranges, diagnosis codes and descriptions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    decode,
    length,
    lit,
    regexp_replace,
    repeat,
    size,
    split,
    substring,
    substring_index,
    translate,
    when,
)

# Encodings that Spark supports natively.
_BUILT_IN_ENCODINGS = (
    "us-ascii",
    "iso-8859-1",
    "utf-8",
    "utf-16",
    "utf-16be",
    "utf-16le",
    "utf-32",
)


def range_midpoint(column: str, open_ranges: Mapping[str, float]) -> Column:
    """Return the midpoint of a range such as ``[50-75)``, or null if it cannot be parsed.

    The brackets may be any characters. ``open_ranges`` maps open-ended ranges to their values.
    """
    text = col(column)
    bounds_text = substring(text, 2, length(text) - 2)
    bounds = split(bounds_text, "-").cast("array<double>")
    mean = aggregate(bounds, lit(0.0), lambda acc, bound: acc + bound) / size(bounds)
    midpoint = when(bounds_text.rlike(r"^[0-9]{1,9}+(?:-[0-9]{1,9}+)*+\z"), mean)
    for range_label, value in open_ranges.items():
        midpoint = when(text == range_label, float(value)).otherwise(midpoint)
    return midpoint


def normalize_code(code: Column | str) -> Column:
    """Strip non-alphanumeric characters to match dictionary codes: ``250.01`` becomes ``25001``."""
    return regexp_replace(code, "[^a-zA-Z0-9]", "")


def zero_pad_code(code: Column | str) -> Column:
    """Apply :func:`normalize_code` and restore leading zeros: ``38.1`` becomes ``0381``."""
    prefix = substring_index(code, ".", 1)
    pad_length = when(prefix.rlike(r"^[0-9]{1,2}\z"), 3 - length(prefix)).otherwise(0)
    return concat(repeat(lit("0"), pad_length), normalize_code(code))


def code_group(code: Column | str) -> Column:
    """Return a diagnosis code's group, which is its first three characters."""
    return substring(code, 1, 3)


def split_words(text: Column | str) -> Column:
    """Strip punctuation and split on single spaces. Empty tokens are kept."""
    return split(regexp_replace(text, r"[^a-zA-Z0-9\p{IsWhite_Space}]", ""), " ")


def decode_bytes(content: Column | str, encoding: str) -> Column:
    """Decode bytes using a Unicode encoding or any single-byte code page such as ``cp1252``."""
    if encoding.lower() in _BUILT_IN_ENCODINGS:
        return decode(content, encoding)
    code_page = [
        bytes([byte]).decode(encoding, errors="replace") for byte in range(256)
    ]
    probe_bytes = bytes(byte for lead in range(128, 256) for byte in (lead, 0xA1))
    if probe_bytes.decode(encoding, errors="replace") != "".join(
        code_page[byte] for byte in probe_bytes
    ):
        raise ValueError(
            f"{encoding} is neither single-byte nor one of {_BUILT_IN_ENCODINGS}"
        )
    char_map = {
        chr(byte): char for byte, char in enumerate(code_page) if char != chr(byte)
    }
    return translate(
        decode(content, "iso-8859-1"), "".join(char_map), "".join(char_map.values())
    )
