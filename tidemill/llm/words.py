"""Plain text helpers shared by the training-data operators.

Lower-casing touches A-Z only and word characters are decided on UTF-8 bytes, so results do
not depend on a locale or on a Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
# Digits, letters (as lower case) and every non-ASCII byte stay; anything else parts words.
_WORD_BYTES = bytes(c if chr(c) in string.digits + string.ascii_lowercase or c >= 128 else 32
                    for c in _LOWER)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # lower() has a byte-wise path for pure ASCII, where both give the same.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def utf8(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def alnum_words(text: str | None) -> list[bytes]:
    """Words of digits, letters and non-ASCII characters, A-Z lower-cased, as UTF-8 bytes."""
    return utf8(text).translate(_WORD_BYTES).split()


def spaced_words(text: str | None) -> list[bytes]:
    """Words parted by ASCII white space only, A-Z lower-cased, as UTF-8 bytes."""
    return utf8(text).translate(_LOWER).split()


def row_key(*columns: str) -> Column:
    """128-bit key of a row by some of its columns; nulls have a place of their own."""
    return F.md5(F.concat_ws("\0", *(F.coalesce(F.col(c).cast("string"), F.lit("\1"))
                                     for c in columns)))


def keep_rows(docs: DataFrame, kept: DataFrame, *columns: str) -> DataFrame:
    """``docs`` whose values of ``columns`` occur in ``kept``, one row for each such value."""
    key = "__row_key"
    return (docs.withColumn(key, row_key(*columns))
            .join(kept.select(row_key(*columns).alias(key)), key, "left_semi")
            .dropDuplicates([key]).drop(key))
