"""Personal data, license notices, URL verdicts and benchmark hits against plain versions."""

from __future__ import annotations

import pickle
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from tidemill.llm import license_scan, url_filter
from tidemill.llm.decontamination import (build_windows, clean_documents, find_windows,
                                          with_hits)
from tidemill.llm.words import alnum_words
from tidemill.llm.personal_data import find_spans, luhn, mod97, personal_data


def plain_base_spans(text):
    """The base kinds by their plain patterns, without any shortcut."""
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
               lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda t: 13 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 9 <= len(digits(t)) <= 15),
    }
    return [(kind, *m.span()) for kind, (pattern, valid) in rules.items()
            for m in re.finditer(pattern, text) if valid(m[0])]


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", " ", "1", "25", "255", "+", "(", ")", "4111 1111 1111 1111",
             "+1 (017) 555-7713", "é", "x@y.example", "256.1.1.1", "10.0.0.1", "\n"]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        found = [s[:3] for s in find_spans(text) if s.kind in ("email", "ip", "card", "phone")]
        assert found == plain_base_spans(text), text


def test_context_adds_spans():
    # An invented account number with a valid check number, and numbers made up for the test.
    iban = "GB82 WEST 1234 5698 7654 32"
    assert mod97(iban.replace(" ", ""))
    kinds = {s.kind for s in find_spans(f"transfer to {iban} or call 030 555 0199 today")}
    assert kinds == {"iban", "national_phone"}
    assert find_spans("the sum 030 555 0199 is odd") == []


def test_personal_data_rows(make_docs):
    docs = make_docs((1, None), (2, ""), (None, "a@b.example"), (3, "a@b.example"),
                     (3, "a@b.example"), (4, "9" * 50_000 + "@"))
    got = {(r.doc_id, len(r.found)) for r in personal_data(docs).collect()}
    assert got == {(1, 0), (2, 0), (None, 1), (3, 1), (4, 0)}
    assert personal_data(docs.limit(0)).count() == 0


@pytest.mark.parametrize("url, host, path, rule", [
    ("https://WWW.Example.com/en/1?q#x", "www.example.com", "/en/1", "www.example.com/en/"),
    ("http://a.example.com/en/1", "a.example.com", "/en/1", "example.com/en/"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/"),
    ("http://x.net/fr/a://b", "x.net", "/fr/a://b", "net/fr/"),
    ("http://x.org?a/b", "x.org", "", None),
    ("no scheme", "", "", None),
    (None, "", "", None),
])
def test_url_parts_and_rules(spark, url, host, path, rule):
    df = spark.createDataFrame([(url,)], "url string")
    row = (df.select(*(c.alias(n) for c, n in zip(url_filter.host_and_path(F.col("url")), "hp")))
           .withColumn("rule", url_filter.fitting_rule(F.col("h"), F.col("p"))).first())
    assert (row.h, row.p, row.rule and row.rule.rule) == (host, path, rule)


def test_url_model_judges_unseen_urls(spark):
    unseen = {"https://casino-bonus.example.org/slots": "block",
              "https://cheap-pills-shop.example.org/order": "block",
              "https://free-bets-now.example.org/en/1": "block",
              "https://www.botany.example.org/en/trees/4": "allow",
              "https://blog.painting.example.org/de/12": "allow", None: "allow"}
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(unseen)],
                                  "page_id long, url string, rule string")
    model = url_filter.fit_url_model(url_filter.labelled_urls(spark))
    got = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, model).collect()}
    assert [got[i] for i in range(len(unseen))] == list(unseen.values())


def test_license_phrases_and_notices(make_docs):
    docs = make_docs(
        (1, "CC-BY, cc by! The GNU General Public\nLicense version 3. All rights, reserved"),
        (2, None), (3, "licensed under the MIT license"), (4, "accc by"))
    got = {r.doc_id: r.scan for r in license_scan.license_notices(docs).collect()}
    assert [(p.word, p.label) for p in got[1].places] == [
        (0, "cc-by"), (2, "cc-by"), (6, "gpl"), (11, "reserved")]
    assert got[2].n_words == 0 and not got[2].places and not got[4].places
    assert {n.label for n in got[3].notices} == {"mit"}


def test_overlapping_notices_leave_the_strongest():
    rules = license_scan.build_rules()
    assert len(rules) > 200
    found = license_scan.detections(" under the apache license version 2 0 now ", rules)
    assert [d.label for d in found] == ["apache-2.0"]


@pytest.mark.parametrize("label, notice", [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("apache-2.0", "http://www.apache.org/licenses/LICENSE-2.0"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal"),
    ("bsd-3-clause", "BSD 3-Clause License"),
    ("bsd-3-clause", "Neither the name of the copyright holder nor the names of its contributors "
                     "may be used to endorse or promote products derived from this software"),
    ("gpl-3", "This program is under GPLv3."),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software "
                "Foundation, either version 3 of the License, or (at your option) any later version"),
    ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
    ("agpl-3.0", "AGPL-3.0-or-later"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("cddl-1.0", "Common Development and Distribution License, Version 1.0"),
    ("eupl-1.2", "Licensed under the EUPL, Version 1.2"),
    ("artistic-2.0", "The Artistic License 2.0"),
    ("boost-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice"),
    ("zlib", "In no event will the authors be held liable for any damages arising from the use of "
             "this software."),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("wtfpl-2", "DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE Version 2, December 2004"),
    ("ofl-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("gfdl-1.3", "under the terms of the GNU Free Documentation License, Version 1.3"),
    ("odbl-1.0", "Open Database License (ODbL) v1.0"),
    ("psf-2", "Python Software Foundation License Version 2"),
    ("cc-by-4.0", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc-sa-3.0", "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported"),
    ("cc-by-sa-4.0", "https://creativecommons.org/licenses/by-sa/4.0/"),
    ("cc-0-1.0", "CC0 1.0 Universal"),
])
def test_notices_as_licenses_word_them(label, notice):
    text = f" {' '.join(plain_words(notice))} "
    found = license_scan.detections(text, license_scan.build_rules())
    assert label in {d.label for d in found}, found


def test_keywords_lose_no_notice():
    rules, rng = license_scan.build_rules(), random.Random(7)
    always = [r._replace(keywords=("",)) for r in rules]
    parts = sorted({w for r in rules for w in re.findall("[a-z0-9]+", r.pattern.pattern)})
    names = [re.sub(r"\(\?:([^|()]*)[^()]*\)\??", r"\1", name)
             for _, name, _ in license_scan.FAMILIES]
    texts = [" released under the gpl ", " distributed under the apache 2 0 terms ",
             " without warranties of any kind "]
    texts += [f" available under the {name} {rng.choice(parts)} "
              for name in names for _ in range(9)]
    texts += [" " + " ".join(rng.choices(parts, k=12)) + " " for _ in range(300)]
    for text in texts:
        assert license_scan.detections(text, rules) == license_scan.detections(text, always), text
    assert all(license_scan.detections(text, rules) for text in texts[:3])


def plain_words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def plain_hits(words, items, length=10):
    covered, hit = set(), set()
    for item, text in items:
        own = plain_words(text)
        size = min(length, len(own))
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in windows:
                covered.update(range(i, i + size))
                hit.add(str(item))
    return len(covered), sorted(hit)


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_benchmark_hits_equal_a_plain_search(spark, make_docs, block_bytes):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(6)] + ["é"]
    item = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, item(12)) for i in range(12)] + [(20, "w1 w2 w3"), (21, ""), (22, None),
                                                  (2, "w5, w5")]
    texts = [item(30) + " " + (rng.choice(items)[1] or "") + "! " + item(9) for _ in range(40)]
    docs = make_docs(*enumerate(texts), (100, None), (101, ""), (0, texts[0]))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = with_hits(docs, benchmark, block_bytes=block_bytes).collect()
    assert len(rows) == 43
    for r in rows:
        words = plain_words(r.text)
        assert r.hits.n_words == len(words)
        assert (sum(s.end - s.start for s in r.hits.spans), r.hits["items"]) == \
            plain_hits(words, items)


def test_clean_documents_keep_their_columns(spark, make_docs):
    docs = make_docs((1, "one two three four"), (2, "zero ONE two, three four five"), (3, None))
    benchmark = spark.createDataFrame([(1, "one two three four five")], "item_id long, text string")
    clean = clean_documents(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r.doc_id for r in clean.collect()} == {1, 3}
    assert clean_documents(docs, benchmark.limit(0)).count() == 3


def test_repeated_notices_take_time_in_proportion():
    rules = license_scan.build_rules()

    def scan(n):
        text = " licensed under the mit license all rights reserved no 1" * n + " "
        start = time.process_time()
        found = license_scan.detections(text, rules)
        places = list(license_scan.phrase_places(text.encode()))
        assert [w for w, _ in places] == [5 + 10 * i for i in range(n)] and len(found) >= n
        return time.process_time() - start

    assert scan(16_000) < 20 * scan(2_000)


def test_suppressed_detections_equal_a_comparison_of_all():
    rng = random.Random(9)
    for _ in range(300):
        text = "".join(rng.choices("abc", k=40))
        rules = [license_scan.Rule(str(i), rng.randrange(4), ("",), re.compile("".join(
            rng.choices("abc.", k=rng.randrange(1, 7))))) for i in range(9)]
        found = sorted((license_scan.Detection(r.label, r.priority, m.start(), m.end())
                        for r in rules for m in r.pattern.finditer(text)),
                       key=lambda d: (-d.priority, d.start - d.end, d.start, int(d.label)))
        kept = []
        for d in found:
            if not any(k.start <= d.start and d.end <= k.end for k in kept):
                kept.append(d)
        got = license_scan.detections(text, rules)
        assert [d[2:] for d in got] == [d[2:] for d in sorted(kept, key=lambda d: (d.start, d.end))]


def test_context_counts_as_whole_words():
    # Made-up numbers.
    kinds = lambda text: [s.kind for s in find_spans(text)]
    assert kinds("locally 030 555 0199") == kinds("the hotel 030 555 0199") == []
    assert kinds("Tel.: 030 555 0199") == kinds("calls to 030 555 0199") == ["national_phone"]


def test_repeated_numbers_take_time_in_proportion():
    def scan(n):
        text = "call 030 555 0199 or mail me@example.org " * n
        start = time.process_time()
        assert len(find_spans(text)) == 2 * n
        return time.process_time() - start

    assert scan(16_000) < 20 * scan(2_000)


def test_windows_equal_a_search_for_each():
    rng = random.Random(1)
    for _ in range(300):
        items = [(i, " ".join(rng.choices("abc", k=rng.randint(0, 9)))) for i in range(6)]
        words = rng.choices([b"a", b"b", b"c", b"d"], k=rng.randint(0, 25))
        want = {}
        for item, text in items:
            own = alnum_words(text)
            n = min(4, len(own))
            for k in range(len(own) - n + 1 if own else 0):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == own[k:k + n]:
                        want.setdefault((at, at + n), set()).add(str(item))
        assert find_windows(words, build_windows(items, 4)) == sorted(
            (*span, sorted(ids)) for span, ids in want.items())


def test_index_of_a_benchmark_stays_small():
    rng = random.Random(2)
    items = [(i, " ".join(f"w{rng.randrange(50000)}" for _ in range(300))) for i in range(500)]
    size = sum(len(text) for _, text in items)
    assert len(pickle.dumps(build_windows(items))) < 6 * size
