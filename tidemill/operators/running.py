"""Running (prefix) aggregates over an explicit arrival order, safe against hot keys.

A keyed running aggregate is naturally ``agg(v) OVER (PARTITION BY key ORDER BY seq)``, but
that window puts every row of a key into one task: a device or word holding a third of all
rows would make one task do a third of the work. A global running aggregate (no key) is worse:
an unpartitioned window moves every row into a single task.

All groups are split into the same contiguous blocks of the order instead:

1. Block edges are quantiles of the first order column, from one mergeable sketch per task, so
   every block holds about as many rows as the next, wherever the values lie.
2. One partial aggregate per ``(key, block)`` is computed with a normal ``groupBy`` (map-side
   combine: one row per key, block and task is shuffled).
3. The prefix over earlier blocks of the same key is a window over that small table.
4. Each prefix joins its key's next block as one more row, placed before all others, and the
   running aggregate is a plain window over ``(key, block)``. A key's rows are spread over as many
   tasks as it has blocks, and nothing is joined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KINDS = ("sum", "count", "max", "min", "first", "concat")
_BLK = "_blk"
_CARRIED = "_carried"
# Rows that one task may hold of one key, and of a table that has no key.
ROWS_PER_BLOCK = 1_000_000
# Blocks of a table without a key, which are its only tasks (fewer if there are fewer rows).
MIN_BLOCKS = 256
# The sketch of the quantiles grows with the number of blocks, not with the rows.
MAX_BLOCKS = 50_000


@dataclass(frozen=True)
class RunningAgg:
    """One running aggregate: ``out = kind(value)`` over rows up to the current one."""

    out: str
    kind: str
    value: str | None = None

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown running aggregate {self.kind!r}")
        if self.kind != "count" and self.value is None:
            raise ValueError(f"{self.kind} needs a value column")


def _frame(spec, include_current: bool, order: list[str] | None = None):
    if not include_current and order is not None and len(order) == 1:
        # Strictly earlier positions: rows tied with the current one are excluded too.
        return spec.rangeBetween(Window.unboundedPreceding, -1)
    return spec.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)


def _joined(values: Column) -> Column:
    """All values as one string; null where there are none."""
    return F.when(F.size(values) > 0, F.array_join(values, ""))


def _start(agg: RunningAgg) -> Column:
    """What a single row contributes."""
    if agg.kind == "count":
        return F.lit(1).cast("long")
    if agg.kind == "first":
        return F.struct(F.col(agg.value).alias("v"))  # the first value may be null
    return F.col(agg.value)


def _over(agg: RunningAgg, values: Column, w) -> Column:
    """The aggregate of contributions, or of aggregates of earlier ones, over a window."""
    if agg.kind in ("sum", "count"):
        return F.sum(values).over(w)
    if agg.kind == "concat":
        return _joined(F.collect_list(values).over(w))
    return {"max": F.max, "min": F.min, "first": F.first}[agg.kind](values).over(w)


def _block_total(agg: RunningAgg, values: Column, order: list[str]) -> Column:
    """The aggregate of a key's contributions in one block."""
    if agg.kind in ("sum", "count"):
        return F.sum(values)
    if agg.kind in ("max", "min"):
        return {"max": F.max, "min": F.min}[agg.kind](values)
    ordered = F.struct(*[F.col(c) for c in order])
    if agg.kind == "first":
        return F.min_by(values, ordered)
    pairs = F.array_sort(F.collect_list(F.when(
        values.isNotNull(), F.struct(ordered.alias("o"), values.alias("v")))))
    return _joined(F.transform(pairs, lambda p: p["v"]))


def _edges(df: DataFrame, column: str, rows_per_block: int, min_blocks: int) -> list[int]:
    """Values that cut ``column`` into blocks of about as many rows each."""
    def quantiles(blocks: int):
        parts = [i / blocks for i in range(1, blocks)]
        sketch = F.percentile_approx(column, parts, max(10_000, 4 * blocks))
        return df.agg(F.count(column), sketch).first()

    rows, found = quantiles(MIN_BLOCKS)
    blocks = min(MAX_BLOCKS, max(min_blocks, -(-rows // rows_per_block)))
    if not rows or blocks < 2:
        return []
    if blocks > MIN_BLOCKS:
        _, found = quantiles(blocks)
    steps = min(blocks, len(found) + 1)
    return sorted({found[i * (len(found) + 1) // steps - 1] for i in range(1, steps)})


def _with_block(df: DataFrame, column: str, edges: list[int]) -> DataFrame:
    """``df`` with the number of the block that its value of ``column`` lies in."""
    if not edges:
        return df.withColumn(_BLK, F.lit(0))
    place = "_place"
    splits = [float("-inf"), *sorted({float(e) for e in edges}), float("inf")]
    buckets = Bucketizer(splits=splits, inputCol=place, outputCol=_BLK, handleInvalid="keep")
    return (buckets.transform(df.withColumn(place, F.col(column).cast("double"))).drop(place)
            .withColumn(_BLK, F.col(_BLK).cast("int")))


def running_aggregate(df: DataFrame, keys: list[str], order: list[str],
                      aggs: list[RunningAgg], include_current: bool = True,
                      rows_per_block: int = ROWS_PER_BLOCK, block_cols: int = 1,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Add running aggregates per key in ``order`` (unique per key), one value per row.

    ``include_current=False`` gives the aggregate over strictly earlier rows (null or 0 when
    there are none); with a single order column, rows tied with the current one count as
    not earlier. Blocks are formed from the first ``block_cols`` order columns, which are numbers
    without nulls: the leading ones as they are and the last of them cut at its quantiles.

    ``bounds_from`` may name a cheaper table holding a superset of the rows' order values (for
    example the raw input before parsing and filtering); block edges are taken from it.
    """
    keys, order = list(keys), list(order)
    cut_col = order[block_cols - 1]
    least = 1 if keys else MIN_BLOCKS
    edges = _edges(bounds_from if bounds_from is not None else df, cut_col, rows_per_block, least)
    cut = _with_block(df, cut_col, edges)
    if block_cols > 1:
        cut = cut.withColumn(_BLK, F.struct(*order[:block_cols - 1], F.col(_BLK).alias("_b")))

    parts = [f"_part{i}" for i in range(len(aggs))]
    given = cut.select("*", *[_start(a).alias(p) for a, p in zip(aggs, parts)])
    if edges or block_cols > 1:
        totals = given.groupBy(*keys, _BLK).agg(
            *[_block_total(a, F.col(p), order).alias(p) for a, p in zip(aggs, parts)])
        earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
        carried = totals.select(*keys, _BLK, *[_over(a, F.col(p), earlier).alias(p)
                                               for a, p in zip(aggs, parts)], F.lit(True).alias(_CARRIED))
        known = F.lit(False)
        for p in parts:
            known = known | F.col(p).isNotNull()
        same_types = [F.col(p).cast(carried.schema[p].dataType).alias(p) for p in parts]
        given = given.select(*[c for c in given.columns if c not in parts], *same_types,
                             F.lit(False).alias(_CARRIED))
        # A carried row has no order values: nulls come first.
        given = given.unionByName(carried.filter(known), allowMissingColumns=True)
    inner = _frame(Window.partitionBy(*keys, _BLK).orderBy(*order), include_current, order)
    results = [_over(a, F.col(p), inner) for a, p in zip(aggs, parts)]
    results = [r["v"] if a.kind == "first" else F.coalesce(r, F.lit(0)) if a.kind == "count" else r
               for a, r in zip(aggs, results)]
    out = given.select("*", *[r.alias(a.out) for a, r in zip(aggs, results)])
    if _CARRIED in out.columns:
        out = out.filter(~F.col(_CARRIED))
    return out.select(*df.columns, *[a.out for a in aggs])


def prefix_max_before(df: DataFrame, order: list[str], value: str, out: str,
                      rows_per_block: int = ROWS_PER_BLOCK,
                      bounds_from: DataFrame | None = None) -> DataFrame:
    """Largest ``value`` among rows strictly earlier in ``order`` over the whole table.

    Null for the first row. Runs without a single-task window: see the module notes.
    """
    return running_aggregate(df, [], order, [RunningAgg(out, "max", value)],
                             include_current=False, rows_per_block=rows_per_block,
                             bounds_from=bounds_from)
