"""License and copyright notices: ordered signature rules over normalised words.

A rule is a regular expression with a label, a priority and keywords. Every match of a rule holds
one of its keywords, so rules run only on texts that do. Where detections overlap, one of higher
priority suppresses others inside its interval, and among equals the longer one wins.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import alnum_words

# Phrases that are always reported, wherever their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: re.Pattern


class Detection(NamedTuple):
    label: str
    priority: int
    start: int
    end: int


# Families: label, names as they stand in normalised text, versions ("" for none).
FAMILIES = [
    ("apache", r"apache(?: software)?", ("1 0", "1 1", "2 0", "")),
    ("mit", r"(?:mit|expat|x11)", ("",)),
    ("bsd", r"bsd", ("2 clause", "3 clause", "4 clause", "0 clause", "")),
    ("gpl", r"(?:gnu )?(?:gpl|general public)", ("1", "2", "3", "1 0", "2 0", "3 0", "")),
    ("lgpl", r"(?:gnu )?(?:lgpl|(?:lesser|library) general public)", ("2", "2 1", "3", "3 0", "")),
    ("agpl", r"(?:gnu )?(?:agpl|affero general public)", ("1", "3", "3 0", "")),
    ("mpl", r"(?:mpl|mozilla public)", ("1 0", "1 1", "2 0", "")),
    ("epl", r"(?:epl|eclipse public)", ("1 0", "2 0", "")),
    ("cddl", r"(?:cddl|common development and distribution)", ("1 0", "1 1", "")),
    ("eupl", r"(?:eupl|european union public)", ("1 0", "1 1", "1 2", "")),
    ("artistic", r"artistic", ("1 0", "2 0", "")),
    ("boost", r"boost(?: software)?", ("1 0", "")),
    ("isc", r"isc", ("",)),
    ("zlib", r"(?:zlib|zlib libpng)", ("",)),
    ("unlicense", r"(?:the )?unlicense", ("",)),
    ("wtfpl", r"(?:wtfpl|do what the fuck you want to public)", ("1", "2", "")),
    ("ofl", r"(?:ofl|sil open font)", ("1 0", "1 1", "")),
    ("gfdl", r"(?:gfdl|gnu free documentation)", ("1 1", "1 2", "1 3", "")),
    ("odbl", r"(?:odbl|open database)", ("1 0", "")),
    ("psf", r"(?:psf|python software foundation)", ("2", "2 0", "")),
]
# Every name of a family holds one of these; abbreviations may be joined with a version.
FAMILY_KEYWORDS = {
    "apache": (" apache",),
    "mit": (" mit ", " expat ", " x11 "),
    "bsd": (" bsd",),
    "gpl": (" gpl", " general public "),
    "lgpl": (" lgpl", " general public "),
    "agpl": (" agpl", " affero "),
    "mpl": (" mpl", " mozilla "),
    "epl": (" epl", " eclipse "),
    "cddl": (" cddl", " common development "),
    "eupl": (" eupl", " european union "),
    "artistic": (" artistic",),
    "boost": (" boost",),
    "isc": (" isc ",),
    "zlib": (" zlib ",),
    "unlicense": (" unlicense ",),
    "wtfpl": (" wtfpl", " do what the fuck "),
    "ofl": (" ofl", " sil open "),
    "gfdl": (" gfdl", " free documentation "),
    "odbl": (" odbl", " open database "),
    "psf": (" psf", " python software "),
}
# Abbreviations that name a license with a version alone, as in "GPLv3" or "MPL-2.0".
ABBREVIATED = ("gpl", "lgpl", "agpl", "mpl", "epl", "cddl", "eupl", "wtfpl", "ofl", "gfdl", "odbl")
# How notices name a license; {name} and {version} are filled from the families, the latter with
# what may stand before it.
FORMS = [
    (40, r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?"
         r"(?:the )?{name}(?: public)?(?: licen[cs]e)?{version}"),
    (30, r"{name} licen[cs]e{version}"),
    (20, r"spdx license identifier {name}{version}"),
]
TITLE = r"{name}{version} licen[cs]e"  # the version first, as in "BSD 3-Clause License"
BEFORE_VERSION = r"(?: version| v)? ?v?"
# Sentences by which the texts of licenses, or the notices they ask for, are known: label,
# keyword, pattern.
SENTENCES = [
    ("apache-2.0", "apache org licenses", r"(?:www )?apache org licenses license 2 0"),
    ("apache-1.1", "apache software foundation",
     r"this product includes software developed by the apache software foundation"),
    ("mit", "associated documentation files",
     r"permission is hereby granted free of charge to any person obtaining a copy of this software "
     r"and associated documentation files"),
    ("boost-1.0", "accompanying documentation covered",
     r"permission is hereby granted free of charge to any person or organization obtaining a copy "
     r"of the software and accompanying documentation covered by this license"),
    ("isc", "with or without fee",
     r"permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     r"without fee is hereby granted provided that"),
    ("bsd-0-clause", "with or without fee",
     r"permission to use copy modify and(?: or)? distribute this software for any purpose with or "
     r"without fee is hereby granted(?! provided)"),
    ("bsd-0-clause", " 0bsd ", r"0bsd"),
    ("bsd", "redistribution and use",
     r"redistribution and use in source and binary forms with or without modification are "
     r"permitted"),
    ("bsd-3-clause", "endorse or promote",
     r"neither the names? of (?:[^ ]+ ){1,20}may be used to endorse or promote products derived "
     r"from this software"),
    ("bsd-4-clause", "all advertising materials",
     r"all advertising materials mentioning features or use of this software must display the "
     r"following acknowledge?ment"),
    *((f"{label}-{version}", "published by the free software",
       rf"gnu {name}general public license as published by the free software foundation "
       rf"(?:either )?version {version}")
      for label, name, versions in (("gpl", "", "123"), ("lgpl", "(?:lesser |library )", "23"),
                                    ("agpl", "affero ", "3")) for version in versions),
    ("lgpl-2.1", "published by the free software",
     r"gnu lesser general public license as published by the free software foundation "
     r"(?:either )?version 2 1"),
    ("zlib", "held liable for any damages",
     r"in no event will the authors be held liable for any damages arising from the use of this "
     r"software"),
    ("unlicense", "unencumbered software",
     r"this is free and unencumbered software released into the public domain"),
    ("artistic", "artistic control",
     r"the copyright holder maintains some semblance of artistic control"),
    ("psf", "python software foundation",
     r"this license agreement is between the python software foundation"),
]
# Creative Commons variants, by abbreviation, full name and address, with and without version.
_BY, _NC = "attribution", " non ?commercial"
_SA, _ND = " share ?alike", " no ?deriv(?:ative)?s?(?: works)?"
CC_PARTS = {"by": _BY, "by sa": _BY + _SA, "by nd": _BY + _ND, "by nc": _BY + _NC,
            "by nc sa": _BY + _NC + _SA, "by nc nd": _BY + _NC + _ND, "zero": "zero", "0": "0"}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0", "")
# Notices that name no license family: priority, label, keyword, pattern.
NOTICES = [
    (15, "copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}"),
    (15, "copyright", "copyright", r"copyright (?:holder|owner)s?"),
    (15, "public-domain", "domain", r"(?:dedicated|released|placed) (?:in|in to|into|to) the "
                                    r"public domain"),
    (15, "permission", "permission", r"permission is hereby granted(?: free of charge)?"),
    (15, "permission", "permission", r"used? by permission of the (?:author|publisher|owner)s?"),
    (15, "no-warranty", "warrant", r"without (?:any )?warrant(?:y|ies) of any kind"),
    (15, "redistribution", "redistribution", r"redistribution and use in source and binary "
                                             r"forms"),
    (10, "reserved", "reserved", r"(?:some|no) rights reserved"),
    (10, "proprietary", "proprietary", r"proprietary and confidential"),
]


def build_rules() -> list[Rule]:
    """All rules, highest priority first; a version makes a rule rank above its family's."""
    rules = []

    def add(label: str, priority: int, keywords: tuple[str, ...], pattern: str) -> None:
        rules.append(Rule(label, priority, keywords, re.compile(f" {pattern.strip()}(?= )")))

    for label, name, versions in FAMILIES:
        for version in versions:
            number = version.replace(" clause", "-clause").replace(" ", ".")
            full = f"{label}-{number}" if version else label
            number = BEFORE_VERSION + version if version else ""
            for priority, form in FORMS:
                add(full, priority + 5 * bool(version), FAMILY_KEYWORDS[label],
                    form.format(name=name, version=number))
            if version:
                add(full, 35, FAMILY_KEYWORDS[label], TITLE.format(name=name, version=number))
            if version and label in ABBREVIATED:
                add(full, 35, FAMILY_KEYWORDS[label], label + number)
    for label, keyword, pattern in SENTENCES:
        add(label, 40, (keyword,), pattern)
    for part, name in CC_PARTS.items():
        for version in CC_VERSIONS:
            label = "-".join(["cc", *part.split(), *([version.replace(" ", ".")] * bool(version))])
            add(label, 30 + 5 * bool(version) + len(part.split()),
                (" cc ", "creative commons", "creativecommons"),
                rf"(?:(?:cc|creative commons) (?:{part}|{name})(?: licen[cs]e)?"
                rf"|creativecommons org licenses {part}) ?{version}")
    add("cc-0-1.0", 36, (" cc0 ", "creativecommons"),
        r"(?:cc0 1 0(?: universal)?|creativecommons org publicdomain zero 1 0)")
    add("cc-0", 31, (" cc0 ",), r"cc0")
    for priority, label, keyword, pattern in NOTICES:
        add(label, priority, (keyword,), pattern)
    return sorted(rules, key=lambda r: -r.priority)


def detections(text: str, rules: list[Rule]) -> list[Detection]:
    """Detections in a text of words with a space before, between and after them.

    Rules are tried in order; a detection inside an interval already taken is suppressed.
    """
    found: list[Detection] = []
    present = {k: k in text for k in {k for r in rules for k in r.keywords}}
    for rule in rules:
        if any(present[k] for k in rule.keywords):
            found += [Detection(rule.label, rule.priority, m.start(), m.end())
                      for m in rule.pattern.finditer(text)]
    found.sort(key=lambda d: (-d.priority, d.start - d.end, d.start))
    kept: list[Detection] = []
    # Intervals taken that lie in no other one: both their starts and their ends rise.
    starts: list[int] = []
    ends: list[int] = []
    for d in found:
        at = bisect_right(starts, d.start)
        if at and ends[at - 1] >= d.end:
            continue
        kept.append(d)
        inside = slice(bisect_left(starts, d.start), bisect_right(ends, d.end))
        starts[inside], ends[inside] = [d.start], [d.end]
    return sorted(kept, key=lambda d: (d.start, d.end))


def phrase_places(text: bytes) -> Iterator[tuple[int, str]]:
    """(word number, label) of every place of a phrase in PHRASES."""
    for phrase, label in PHRASES.items():
        spaced = f" {phrase} ".encode()
        at, counted, number = text.find(spaced), 0, 0
        while at >= 0:
            number += text.count(b" ", counted, at)
            counted = at
            yield number, label
            at = text.find(spaced, at + 1)


def license_notices(docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row with the license phrases and notices in its whole text.

    Null and empty texts have no words and no notices; rows that repeat are reported each;
    other columns are ignored; an empty table gives an empty result.

    Returns ``doc_id`` and ``scan``: ``n_words``, ``places`` (start word and label of every
    phrase) and ``notices`` (label, priority, start and end in the normalised text).
    """
    rules = build_rules()
    words_to_scan = tuple({k.encode() for r in rules for k in r.keywords})

    def scan(text: str | None) -> dict:
        words = alnum_words(text)
        spaced = b" " + b" ".join(words) + b" "
        notices = (detections(spaced.decode("utf-8", "replace"), rules)
                   if any(w in spaced for w in words_to_scan) else [])
        return {"n_words": len(words),
                "places": [{"word": w, "label": s} for w, s in sorted(phrase_places(spaced))],
                "notices": [d._asdict() for d in notices]}

    @F.pandas_udf("n_words long, places array<struct<word:long,label:string>>, "
                  "notices array<struct<label:string,priority:int,start:long,end:long>>")
    def scanned(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([scan(t) for t in texts], columns=["n_words", "places", "notices"])

    return docs.select(F.col(id_col).alias("doc_id"), scanned(F.col(text_col)).alias("scan"))
