"""Token cleaning and text previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() treats as whitespace:
# U+0009..U+000D, U+001C..U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = "".join(
    chr(c)
    for c in [
        *range(0x09, 0x0E),
        *range(0x1C, 0x21),
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    ]
)


def strip_unicode(col: Column | str) -> Column:
    """Strip Unicode whitespace of any kind from both ends of a string."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(UNICODE_WHITESPACE))


def clean_token(col: Column | str) -> Column:
    """Strip Unicode whitespace at both ends, then lower-case (tags and keywords)."""
    return F.lower(strip_unicode(col))


def split_list(col: Column | str) -> Column:
    """Split a comma-separated list, keeping empty pieces (trailing ones too)."""
    return F.split(F.col(col) if isinstance(col, str) else col, ",", -1)


def first_token(col: Column | str) -> Column:
    """The cleaned text before the first comma; the whole value when there is none."""
    return clean_token(F.substring_index(F.col(col) if isinstance(col, str) else col, ",", 1))


def snippet(col: Column | str, n: int) -> Column:
    """First ``n`` code points followed by three dots; null text gives null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.substring(c, 1, n), F.lit("..."))
