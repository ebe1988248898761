"""Column expressions for splitting, number parsing and decoding text.

All of these stay JVM-side (inside whole-stage codegen): no Python runs per row.
"""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def decimal_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and the ASCII digit it stands for.

    Built from the Unicode database rather than written out: a number field may use the
    digits of any script, as the JDK's integer parser accepts them. That parser reads UTF-16
    code units one at a time, so only digits of the Basic Multilingual Plane count; a digit
    outside it arrives as two surrogates and makes the field invalid.
    """
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


def _strip_trailing(col: Column, sep: str) -> Column:
    """Remove every trailing ``sep`` character (a JVM trim, not a regex)."""
    if sep == " ":
        return F.rtrim(col)
    return F.rtrim(col, F.lit(sep))


def split_dropping_trailing(col: Column, sep: str) -> Column:
    """Split at every ``sep`` like ``String.split`` on the JDK.

    Empty fields at the start and between separators are kept and trailing empty fields are
    dropped, so a line made only of separators gives an empty array while an empty line gives
    one empty field. Spark's own ``split`` keeps trailing empty fields.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    stripped = _strip_trailing(col, sep)
    pattern = re.escape(sep) if sep != " " else " "
    return (F.when(col == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def java_int(field: Column) -> Column:
    """Parse a 32-bit integer the way ``Integer.parseInt`` does, or return null.

    Accepted: an optional ``+`` or ``-`` followed by one or more decimal digits of any script,
    with a value in the signed 32-bit range. No trimming: a space, a decimal point or an
    empty field makes the field invalid. The result is null exactly when the field is invalid.
    """
    return ascii_int(ascii_digits(field))


def ascii_digits(field: Column) -> Column:
    """Replace every decimal digit of any script with its ASCII digit.

    Pure-ASCII text (the common case) skips the table lookup.
    """
    src, dst = decimal_digit_table()
    return F.when(field.rlike(r"^[\x00-\x7F]*\z"), field).otherwise(F.translate(field, src, dst))


def ascii_int(field: Column) -> Column:
    """:func:`java_int` for text whose digits are already ASCII."""
    # Anchor with \z, not $: a regex $ also matches before a trailing line terminator (\r).
    # Once the shape is checked, Spark's cast has the same semantics: sign, leading zeros,
    # and null (try_cast) outside the 32-bit range.
    return F.when(field.rlike(r"^[+-]?[0-9]+\z"), field.try_cast("int"))


def int_div(value: Column, divisor: int) -> Column:
    """Exact integer division truncating toward zero (the SQL ``div`` operator)."""
    return F.call_function("div", value, F.lit(divisor))


def index_text(index: Column) -> Column:
    """A generated record's value: its index divided by 3 (truncating), in decimal."""
    return int_div(index, 3).cast("string")


def decode_utf8(raw: Column) -> Column:
    """Decode bytes as UTF-8, replacing each maximal ill-formed subsequence with U+FFFD.

    A byte-order mark is kept as U+FEFF, empty bytes give an empty string and null stays null.
    """
    return F.make_valid_utf8(raw.cast("string"))
