"""Small made-up tables for the training-data operators."""

from __future__ import annotations

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hits string, hash int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from ``(doc_id, text)`` or ``(doc_id, text, source)``, with columns whose names
    the operators use themselves."""
    def make(*rows):
        return spark.createDataFrame(
            [(r[0], r[1], None, r[2] if len(r) > 2 else None, None, "x", 1) for r in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def tokenizer():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
