"""Token counts from a compiled finite-state transducer, without building the tokens.

Between two words a byte-level BPE tokenizer forgets what came before: no token spans the place
where white space follows anything else. These places are the transducer's resets. A transition
reads the text from one reset to the next and emits its number of tokens; transitions are
compiled when first met. A chunk of a text, cut anywhere, acts as a map on states: text still
open at its start, tokens emitted inside, text still open at its end. Such maps compose
associatively, so chunks are read independently and joined pairwise.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemill.llm.tokenizers import (SPACE, Remembered, fast_merges, load_tokenizer,
                                     read_tokenizer, special_starts)

_BETWEEN_RESETS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# How byte-level BPE parts a text into runs before it merges bytes.
RUNS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CHUNK_CHARS = 1 << 20


class ChunkMap(NamedTuple):
    """What a chunk does to the count: ``last`` is None where no reset lies inside."""
    first: str
    inner: int = 0
    last: str | None = None


class Transducer:
    def __init__(self, definition: str):
        tokenizer = load_tokenizer(definition)
        if type(tokenizer.pre_tokenizer).__name__ != "ByteLevel" or tokenizer.normalizer:
            raise ValueError("only byte-level BPE without a normalizer resets at white space")
        self.tokenizer, self.special = tokenizer, special_starts(definition)
        self.encode = fast_merges(definition, RUNS).encode_ordinary
        self.emitted = Remembered(self._compile)

    def _compile(self, text: str) -> int:
        if any(c in text for c in self.special):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        return len(self.encode(text))

    def chunk(self, text: str) -> ChunkMap:
        return self._map(_BETWEEN_RESETS.findall(text), 0)

    def _map(self, parts: list[str], inner: int) -> ChunkMap:
        if len(parts) < 2:
            return ChunkMap(parts[0] if parts else "", inner)
        return ChunkMap(parts[0], inner + sum(map(self.emitted.__getitem__, parts[1:-1])), parts[-1])

    def compose(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks that follow each other."""
        open_text = (a.first if a.last is None else a.last) + b.first
        parts = ([] if a.last is None else [a.first]) + _BETWEEN_RESETS.findall(open_text)
        return self._map(parts + ([] if b.last is None else [b.last]), a.inner + b.inner)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text, as the tokenizer gives them without added special tokens."""
        maps = [self.chunk(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i]
                    for i in range(0, len(maps), 2)]
        return sum(m.inner + sum(self.emitted[p] for p in (m.first, m.last) if p) for m in maps)


@lru_cache(maxsize=2)
def transducer(definition: str) -> Transducer:
    """One transducer for a worker, which keeps its compiled transitions between tasks."""
    return Transducer(definition)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text; null and empty texts have none."""
    definition = read_tokenizer(tokenizer_path)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        count = transducer(definition).count
        return pd.Series([count(t) if t else 0 for t in texts], dtype="int64")

    return counted(text)
