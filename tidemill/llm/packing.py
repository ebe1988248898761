"""Packing documents into token sequences of one length, mixed by source.

Every source has a queue and a target share of all tokens. Sequences are filled by deficit round
robin: each earns its share of a sequence as credit, is served while it has credit, and carries
what it could not use or has overdrawn to the next sequence. Each partition packs what it can
at the target mix. Text that would spoil the mix, because other sources have run dry there, is
dealt anew over fewer partitions, where it meets the sources it lacked. What the first partitions
owe a source by then is its credit in the second ones.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidemill.llm.tokenizers import read_tokenizer, word_ids
from tidemill.session import run_dir

LENGTH = 4096
END_ID = 2
# A source is served at least this many tokens at a time, so documents aren't cut too finely.
SMALLEST_PIECE = 256
# Share of a sequence that may come from sources without credit.
TOLERANCE = 0.25
# Tokens that wait in a task at most, over all queues.
WAITING = 4 << 20
# Sources with a queue of their own; smaller ones share one.
MAX_SOURCES = 1000
OTHER = "\0other"

BATCH_ROWS = 10_000
ROWS = 200

NUMBERS = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
PIECES = ", ".join(f"{n} long" for n in NUMBERS) + ", source string, ids binary"
ARROW_PIECES = [*((n, pa.int64()) for n in NUMBERS), ("source", pa.string()), ("ids", pa.binary())]


class Queue:
    """Documents of one source that wait to be packed."""

    def __init__(self, share: float, credit: float = 0.0):
        self.share, self.credit, self.tokens = share, credit, 0
        self.docs: deque = deque()

    def add(self, doc_id, source, start: int, total: int, ids: bytes) -> None:
        self.docs.append((doc_id, source, start, total, memoryview(ids)))
        self.tokens += len(ids) // 4

    def take(self, room: int) -> Iterator[tuple]:
        """Pieces of at most ``room`` tokens together, from the front."""
        self.credit -= min(room, self.tokens)
        while room and self.docs:
            doc_id, source, start, total, ids = self.docs.popleft()
            n = min(room, len(ids) // 4)
            if n < len(ids) // 4:
                self.docs.appendleft((doc_id, source, start + n, total, ids[4 * n:]))
            room -= n
            self.tokens -= n
            yield doc_id, source, start, total, ids[:4 * n]


class Packer:
    """Fills the sequences of one task."""

    def __init__(self, shares: dict, first_sequence: int, length: int, last: bool,
                 credits: dict | None = None):
        self.queues = {s: Queue(share, (credits or {}).get(s, 0.0)) for s, share in shares.items()}
        self.next_sequence, self.length, self.last = first_sequence, length, last

    def add(self, doc_id, source, start: int, total: int, ids: bytes) -> None:
        name = source if source in self.queues else OTHER
        self.queues.setdefault(name, Queue(0.0)).add(doc_id, source, start, total, ids)

    @property
    def waiting(self) -> int:
        return sum(q.tokens for q in self.queues.values())

    def sequence(self, length: int) -> list[tuple] | None:
        """Pieces that fill one sequence, or None if too few sources have credit and text.

        The last task in line packs at any mix.
        """
        for q in self.queues.values():
            q.credit += q.share * length
        ready = sorted((q for q in self.queues.values() if q.tokens), key=lambda q: -q.credit)
        earned = sum(min(max(int(q.credit), 0), q.tokens) for q in ready)
        if not self.last and earned < (1 - TOLERANCE) * length:
            for q in self.queues.values():
                q.credit -= q.share * length
            return None
        pieces, room = [], length
        for q in ready:
            n = min(q.tokens, room, int(q.credit))
            if n > 0 and n >= min(SMALLEST_PIECE, q.tokens):
                pieces += q.take(n)
                room -= n
        while room:  # the rest evenly, whoever is owed most first
            ready = [q for q in ready if q.tokens]
            for q in sorted(ready, key=lambda q: -q.credit):
                n = min(q.tokens, room, max(SMALLEST_PIECE, room // len(ready)))
                if n:
                    pieces += q.take(n)
                    room -= n
        return pieces

    def packed(self, length: int) -> list[tuple] | None:
        """Rows of one new sequence, without the ids."""
        pieces = self.sequence(length)
        if pieces is None:
            return None
        rows, offset = [], 0
        for doc_id, source, start, total, ids in pieces:
            n = len(ids) // 4
            rows.append((doc_id, start, n, crc32(ids), total, self.next_sequence, offset,
                         source, None))
            offset += n
        self.next_sequence += 1
        return rows

    def drain(self, keep: int) -> Iterator[list[tuple]]:
        """Pack until at most ``keep`` tokens wait; what would spoil the mix leaves unpacked."""
        while self.waiting > max(keep, self.length - 1):
            rows = self.packed(self.length)
            yield rows if rows is not None else self.unpacked()
        if keep:
            return
        if not self.last:
            while self.waiting:
                yield self.unpacked()
        while self.waiting:  # the rest in powers of two, which need no padding
            yield self.packed(1 << (self.waiting.bit_length() - 1)) or []

    def unpacked(self) -> list[tuple]:
        """A sequence's worth of tokens of the source that is furthest ahead of its share."""
        total = self.waiting
        q = max((q for q in self.queues.values() if q.tokens), key=lambda q: q.tokens - q.share * total)
        credit = q.credit
        rows = [(doc_id, start, len(ids) // 4, None, whole, None, None, source, bytes(ids))
                for doc_id, source, start, whole, ids in q.take(self.length)]
        q.credit = credit
        return rows


def source_shares(docs: DataFrame) -> dict:
    """Share of each source in all text, by bytes; small sources beyond MAX_SOURCES as one."""
    size = F.octet_length(F.coalesce("text", F.lit(""))) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    top = sizes.orderBy(F.desc("size"), "source").limit(MAX_SOURCES).collect()
    shares = {r["source"]: r["size"] / total for r in top}
    return shares | {OTHER: max(0.0, 1 - sum(shares.values()))}


def owed(pieces: DataFrame, shares: dict) -> dict:
    """By how many tokens each source is behind its share of all packed ``pieces``."""
    known = pieces.sparkSession.createDataFrame([(s, s) for s in shares], "name string, queue string")
    # A null source has a queue of its own, so "other" stands for those that have none.
    queue = F.when(F.col("name").isNull() & F.col("source").isNotNull(), OTHER).otherwise(F.col("queue"))
    served = {r["queue"]: r["n"] for r in (
        pieces.groupBy("source").agg(F.sum("length").alias("n"))
        .join(known, F.col("source").eqNullSafe(F.col("name")), "left")
        .groupBy(queue.alias("queue")).agg(F.sum("n").alias("n")).collect())}
    total = sum(served.values())
    return {s: share * total - served.get(s, 0) for s, share in shares.items()}


def _pack(rows: DataFrame, reader: Callable[[], Callable[[dict], tuple]], shares: dict,
          level: int, length: int, last: bool, credits: dict | None = None) -> DataFrame:
    """Pack each partition of ``rows``; ``reader``, called once in each task, gives a function
    that makes what a queue takes from a row."""
    id_type = rows.schema["doc_id"].dataType
    schema = f"doc_id {id_type.simpleString()}, {PIECES}"
    arrow = pa.schema([("doc_id", to_arrow_type(id_type)), *ARROW_PIECES])

    def batch(pieces: list[tuple]) -> pa.RecordBatch:
        columns = zip(*pieces) if pieces else [()] * len(arrow)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = (level << 24) + TaskContext.get().partitionId()
        packer, read, out = Packer(shares, task << 32, length, last, credits), reader(), []
        for got in batches:
            # A few rows at a time: as Python strings, texts take several times their size.
            for row in (r for i in range(0, len(got), ROWS) for r in got.slice(i, ROWS).to_pylist()):
                packer.add(*read(row))
                if packer.waiting > WAITING:
                    for pieces in packer.drain(WAITING // 2):
                        out += pieces
                        if len(out) > BATCH_ROWS:
                            yield batch(out)
                            out = []
        for pieces in packer.drain(0):
            out += pieces
            if len(out) > BATCH_ROWS:
                yield batch(out)
                out = []
        yield batch(out)

    return rows.mapInArrow(work, schema)


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = LENGTH,
                   end_id: int = END_ID, shares: dict | None = None) -> DataFrame:
    """Pack all ``docs`` (``doc_id, text, source``) into sequences of ``length`` token ids.

    A document is the ids of its text and then ``end_id``; it may be cut anywhere, and each id
    lies in exactly one piece. All sequences are full but for the last few of the last tasks,
    whose lengths are powers of two. ``shares`` gives the target share of tokens by source; by
    default every source has its share of all text. Null texts count as empty, a null source is
    a source of its own, repeated rows are packed each, other columns are ignored, and an empty
    table gives an empty result.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id,
    offset, source``. The ids of a piece are those of its document from ``start`` on.
    """
    spark, definition = docs.sparkSession, read_tokenizer(tokenizer_path)
    texts = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text")
    shares = source_shares(texts) if shares is None else shares
    end = end_id.to_bytes(4, "little")

    def tokenized() -> Callable[[dict], tuple]:
        encode = word_ids(definition).encode

        def read(row: dict) -> tuple:
            ids = encode(row["text"]) + end
            return row["doc_id"], row["source"], 0, len(ids) // 4, ids

        return read

    def waiting() -> Callable[[dict], tuple]:
        return lambda row: tuple(row[c] for c in ("doc_id", "source", "start", "doc_tokens", "ids"))

    # Written once: both what is packed and what is dealt anew come from the same run.
    path = run_dir(spark, "packing")
    _pack(texts, tokenized, shares, 0, length, last=False).write.parquet(path)
    first = spark.read.parquet(path)
    rest = first.where("sequence_id is null")
    tokens = rest.agg(F.sum("length")).first()[0] or 0
    packed, tasks = first.where("sequence_id is not null"), 1 + tokens // (2 * WAITING)
    credits = {s: n / tasks for s, n in owed(packed, shares).items()}
    again = _pack(rest.repartition(tasks), waiting, shares, 1, length, last=True, credits=credits)
    return packed.unionAll(again).drop("ids")
