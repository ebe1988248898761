"""Personal data in text: patterns propose spans, validators confirm them, context scores them.

Four kinds are always reported when pattern and validator agree: e-mail addresses, IPv4
addresses, payment card numbers (Luhn) and international phone numbers. Further spans depend
on their surroundings: bank accounts (IBAN, mod 97), national phone numbers and identity
numbers start from a score of their own, which words nearby raise or lower.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("iban", "national_phone", "identity_number")
KINDS = BASE_KINDS + MORE_KINDS

# Words that make a kind likelier within CONTEXT_CHARS before or after a span.
CONTEXT = {
    "email": ("mail", "contact", "write to"),
    "ip": ("ip", "address", "server", "login"),
    "card": ("card", "visa", "credit", "payment", "expires"),
    "phone": ("call", "phone", "telephone", "tel", "mobile", "fax"),
    "iban": ("iban", "bank", "account", "transfer"),
    "national_phone": ("call", "phone", "telephone", "tel", "mobile", "fax"),
    "identity_number": ("ssn", "social security", "identity", "passport"),
}
# Words that make any kind less likely: the number is an example or something else.
DOUBTS = ("isbn", "order no", "version", "serial", "example number")
CONTEXT_CHARS = 40


def _any_word(words: tuple[str, ...]) -> re.Pattern:
    """Any of the words or its plural, as a whole word."""
    return re.compile(rf"(?<![^\W\d_])(?:{'|'.join(map(re.escape, words))})s?(?![^\W\d_])")


_CONTEXT, _DOUBTS = {kind: _any_word(words) for kind, words in CONTEXT.items()}, _any_word(DOUBTS)
# Score of a confirmed span without context; the four base kinds are reported at any score.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.8,
          "national_phone": 0.3, "identity_number": 0.3}
CONTEXT_BONUS, DOUBT_MALUS, REPORTED = 0.3, 0.3, 0.5


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN (no spaces) has a valid check number."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


# Possessive runs and the look-behind only save retries inside one run of digits; a pattern
# that starts later in the same run would fail the same way.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                   r"(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![\w+(-])\(?0?[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -][0-9]{3,4}(?![\w-])")
_IDENTITY = re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        else:
            last = max(last, at + 1)  # no local part reaches back over this sign
        at = text.find("@", max(at + 1, last))


def _matches(pattern: re.Pattern, text: str, valid) -> Iterator[tuple[int, int]]:
    for m in pattern.finditer(text):
        if valid(m[0]):
            yield m.span()


def _ip_parts(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255
               for p in text.split("."))


def _card_number(text: str) -> bool:
    digits = _digits(text)
    return 13 <= len(digits) <= 19 and luhn(digits)


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for kind, spans in (
            ("ip", _matches(_IP, text, _ip_parts)),
            ("card", _matches(_CARD, text, _card_number)),
            ("phone", _matches(_PHONE, text, lambda t: 9 <= len(_digits(t)) <= 15)),
            ("iban", _matches(_IBAN, text, lambda t: mod97(t.replace(" ", "")))),
            ("national_phone", _matches(_NATIONAL, text, lambda t: 7 <= len(_digits(t)) <= 12)),
            ("identity_number", _matches(_IDENTITY, text, lambda t: t[:3] not in ("000", "666"))),
    ):
        for start, end in spans:
            yield kind, start, end


def find_spans(text: str | None) -> list[Span]:
    """Spans of personal data, by kind as in ``KINDS`` and then by start; offsets in characters.

    The base kinds are reported as soon as their validator agrees. Other kinds need a score of
    ``REPORTED`` or more after context and must not overlap a base span.
    """
    if not text:
        return []
    found: list[Span] = []
    base: list[tuple[int, int]] = []
    starts: list[int] = []  # of the base spans in order
    reach: list[int] = []  # how far the spans up to each of them reach
    for kind, start, end in _proposed(text):
        near = (text[max(0, start - CONTEXT_CHARS):start] + " "
                + text[end:end + CONTEXT_CHARS]).lower()
        score = (SCORES[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near))
                 - DOUBT_MALUS * bool(_DOUBTS.search(near)))
        if kind in BASE_KINDS:
            base.append((start, end))
        elif score < REPORTED:
            continue
        elif base:
            if not starts:
                base.sort()
                starts, reach = [s for s, _ in base], list(accumulate((e for _, e in base), max))
            before = bisect_left(starts, end)
            if before and reach[before - 1] > start:
                continue
        found.append(Span(kind, start, end, round(min(1.0, max(0.0, score)), 3)))
    return found


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its spans of personal data.

    Null and empty texts have no spans; rows that repeat are reported each; other columns are
    ignored; an empty table gives an empty result.

    Returns ``doc_id`` and ``found``, an array of ``kind, start, end, score``.
    """
    @F.pandas_udf("array<struct<kind:string,start:long,end:long,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(find_spans)

    return docs.select(F.col(id_col).alias("doc_id"), spans(F.col(text_col)).alias("found"))
