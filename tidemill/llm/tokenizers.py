"""Public tokenizers on executors, asked once for each distinct piece of text.

A text falls apart at white space into pieces that a tokenizer treats independently of each
other. Each Python worker remembers what it has asked, up to a fixed number of pieces.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

# White space as tokenizers define it (the Unicode property); str.split() knows four more.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_MORE_SPACE = "\x1c\x1d\x1e\x1f"
_WORD = re.compile(f"[^{SPACE}]+")
# Pieces to remember in one worker: about 50 MB.
REMEMBERED = 200_000
WORD_END = b"\xff"


def read_tokenizer(path: str) -> str:
    """The definition of a tokenizer (``tokenizers`` JSON), to be shipped with a task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def words(text: str) -> list[str]:
    """Runs of anything but white space."""
    if any(c in text for c in _MORE_SPACE):
        return _WORD.findall(text)
    return text.split()


class Remembered(dict):
    """Results of ``make`` by piece of text, forgotten together when there are too many."""

    def __init__(self, make: Callable[[str], object]):
        super().__init__()
        self.make = make

    def __missing__(self, piece: str):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[piece] = self.make(piece)
        return value


def byte_symbols() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for
    themselves, the others for characters from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def fast_merges(definition: str, pattern: str = r"[\s\S]+") -> tiktoken.Encoding:
    """The merges of a byte-level BPE, whose ids rise in merge order, as a faster encoder.

    A vocabulary that marks the ends of words gets the byte ``WORD_END``, which UTF-8 never
    uses, in place of the mark.
    """
    model = json.loads(definition)["model"]
    mark, symbols = model.get("end_of_word_suffix") or "", byte_symbols()

    def key(token: str) -> bytes:
        ends = bool(mark) and token.endswith(mark)
        plain = token.removesuffix(mark) if ends else token
        return bytes(symbols[c] for c in plain) + WORD_END * ends

    special = {t["content"] for t in json.loads(definition)["added_tokens"]}
    ranks = {key(t): i for t, i in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def special_starts(definition: str) -> str:
    """First characters of the special tokens, which a text may hold as plain strings."""
    return "".join({t["content"][0] for t in json.loads(definition)["added_tokens"]})


# A word with the punctuation after it: each part is one run for a word-end vocabulary.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:;=>?@\[-`{-~]*)")


class WordIds:
    """Ids of texts for a tokenizer that lower-cases, drops white space and marks word ends."""

    def __init__(self, definition: str):
        self.tokenizer = load_tokenizer(definition)
        self.merge = fast_merges(definition)._core_bpe.encode_single_piece
        self.known = Remembered(self._word)
        self.special = [t["content"].lower() for t in json.loads(definition)["added_tokens"]]

    def _word(self, word: str) -> bytes:
        if word.isalpha() and is_latin(word):
            return array("I", self.merge(word.lower().encode() + WORD_END)).tobytes()
        parts = _PLAIN.fullmatch(word)
        if parts and parts[2]:
            end = array("I", self.merge(parts[2].encode() + WORD_END)).tobytes()
            return self.known[parts[1]] + end
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        if is_latin(text):
            # Fewer words to know; beyond Latin-1 this may depend on neighbours. Special tokens
            # are told from plain text by their case.
            lower = text.lower()
            if not any(s in lower for s in self.special):
                text = lower
        return b"".join(map(self.known.__getitem__, words(text)))


def is_latin(text: str) -> bool:
    """Whether a text is within Latin-1, where case and composition are one to one."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def word_ids(definition: str) -> WordIds:
    """One encoder for a worker, which keeps what it knows between tasks."""
    return WordIds(definition)
