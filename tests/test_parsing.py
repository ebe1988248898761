"""Reading-line parsing: field splitting, integer rules and failure on invalid lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tidemill.operators.events import parse_lenient, parse_strict, repair_lines

# Lines made up for the test: each exercises one parsing rule.
CASES = [
    ("a,1,2", ("a", 1, 2)),
    ("a,1,2,extra", ("a", 1, 2)),
    (",+5,007", ("", 5, 7)),
    ("a,-2147483648,2147483647", ("a", -2147483648, 2147483647)),
    ("a,2147484,1", ("a", 2147484, 1)),
    (" Kiln-07 ,3,4", (" Kiln-07 ", 3, 4)),
    ("a,١٢,3", ("a", 12, 3)),
    ("a,１２,3", ("a", 12, 3)),
    ("a,-0,0", ("a", 0, 0)),
    ("a,1", "missing field"),
    ("a,1,", "missing field"),
    ("a,1,,,", "missing field"),
    ("", "missing field"),
    (",,,", "missing field"),
    ("a, 5,2", "bad ts"),
    ("a,5.0,2", "bad ts"),
    ("a,,2", "bad ts"),
    ("a,2147483648,2", "bad ts"),
    ("a,+,2", "bad ts"),
    ("a,1,2\r", "bad value"),
    ("a;1;2", "missing field"),
    ("a,1,9999999999999", "bad value"),
    ("a,\U0001D7CF,2", "bad ts"),  # a digit outside the Basic Multilingual Plane
]


def _lines(spark):
    rows = [(i, line) for i, (line, _) in enumerate(CASES)]
    return spark.createDataFrame(rows, "seq long, value string")


def test_lenient_parse_matches_rules(spark):
    events, quarantine = parse_lenient(_lines(spark))
    got = {r.seq: (r.id, r.ts, r.value) for r in events.collect()}
    rejected = {r.seq: r.reason for r in quarantine.collect()}
    for i, (line, expected) in enumerate(CASES):
        if isinstance(expected, tuple):
            assert got.get(i) == expected, line
            assert i not in rejected
        else:
            assert rejected.get(i) == expected, line
            assert i not in got
    assert len(got) + len(rejected) == len(CASES)


def test_quarantine_keeps_raw_line(spark):
    _, quarantine = parse_lenient(_lines(spark))
    raw = {r.seq: r.value for r in quarantine.collect()}
    assert raw[19] == "a,1,2\r"


def test_strict_parse_fails_naming_the_line(spark):
    with pytest.raises(PySparkException, match="invalid reading line"):
        parse_strict(_lines(spark)).collect()


def test_strict_parse_passes_clean_lines(spark):
    clean = spark.createDataFrame([(0, "a,1,2"), (1, "b,3,4")], "seq long, value string")
    assert [tuple(r) for r in parse_strict(clean).select("id", "ts", "value").orderBy("id")
            .collect()] == [("a", 1, 2), ("b", 3, 4)]


def test_strict_failure_survives_pruning(spark):
    with pytest.raises(PySparkException, match="invalid reading line"):
        parse_strict(_lines(spark)).count()


def test_lines_damaged_in_their_formatting_are_repaired(spark):
    # Made-up damaged lines and what is rescued of them.
    cases = {
        "a;5;7": ("a", 5, 7), " a , 5\t,7\r": (" a ", 5, 7), "a,5.0,7.00": ("a", 5, 7),
        "a,1772410132123,7": ("a", 1772410132, 7), "a,-3000000000001,7": None,
        "a,-2147483649,7": ("a", -2147484, 7), "a;b,5.0,7": ("a;b", 5, 7), "a, 5 ,7,x": ("a", 5, 7),
        "a,5.5,7": None, "a,5.,7": None, "a,5,3000000000": None, "a,5": None, "": None, ";;": None,
        None: None, "a,12345678901234567890123456789012345678901234567890,7": None,
    }
    rows = [(i, text, "damaged") for i, text in enumerate(cases)]
    events, left = repair_lines(spark.createDataFrame(rows, "seq long, value string, reason string"))
    want = [(i, *event) for i, event in enumerate(cases.values()) if event]
    assert sorted(map(tuple, events.collect())) == want
    assert sorted(left.collect()) == [r for r, event in zip(rows, cases.values()) if not event]
