"""Reading lines ``id,ts,value`` into typed events, and assigning event-time windows.

A reading line is split at every comma with trailing empty fields dropped. It is valid when
it has at least three fields and fields two and three are 32-bit integers (see
:func:`tidemill.functions.text.java_int`); later fields are ignored. ``id`` is field one
verbatim: case and surrounding spaces are significant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.functions.text import ascii_digits, ascii_int, split_dropping_trailing

REASON_MISSING = "missing field"
REASON_BAD_TS = "bad ts"
REASON_BAD_VALUE = "bad value"


def with_parsed_fields(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``id``, ``ts``, ``value`` (typed) and ``reason`` (null when the line is valid).

    The raw text is kept as ``line``. The split and the digit normalization are separate
    projections so that each is evaluated once per line, not once per use.
    """
    others = [c for c in lines.columns if c not in (text_col, "id", "ts", "line", "reason")]
    split = lines.select(*others, F.col(text_col).alias("line"),
                         split_dropping_trailing(F.col(text_col), ",").alias("_f"))
    fields = split.select(*others, "line", F.size("_f").alias("_n"),
                          F.get("_f", 0).alias("id"),
                          ascii_digits(F.get("_f", 1)).alias("_ts"),
                          ascii_digits(F.get("_f", 2)).alias("_value"))
    typed = fields.select(*others, "line", "_n", "id",
                          ascii_int(F.col("_ts")).alias("ts"),
                          ascii_int(F.col("_value")).alias("value"))
    reason = (F.when(F.col("line").isNull() | (F.col("_n") < 3), F.lit(REASON_MISSING))
              .when(F.col("ts").isNull(), F.lit(REASON_BAD_TS))
              .when(F.col("value").isNull(), F.lit(REASON_BAD_VALUE)))
    # ``reason`` comes out of a one-row generator: the optimizer cannot push a filter on it
    # below the generator, so filtering on validity does not inline (and re-run) the parse.
    return typed.select(*others, "line", "id", "ts", "value",
                        F.inline(F.array(F.struct(reason.alias("reason")))))


def parse_lenient(lines: DataFrame, text_col: str = "value",
                  parsed: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split lines into ``(events, quarantine)``.

    ``events`` has ``seq, id, ts, value`` plus any other input columns; ``quarantine`` has
    the other input columns (``seq`` first), the raw ``value`` and a ``reason`` for every
    invalid line. Each input line lands in exactly one. A job that uses both may pass the lines
    from :func:`with_parsed_fields`, persisted, as ``parsed``; they are not parsed again then.
    """
    if parsed is None:
        parsed = with_parsed_fields(lines, text_col)
    keep = [c for c in parsed.columns if c not in ("line", "reason")]
    events = parsed.filter(F.col("reason").isNull()).select(*keep)
    passthrough = [c for c in parsed.columns if c not in ("line", "id", "ts", "value", "reason")]
    quarantine = parsed.filter(F.col("reason").isNotNull()).select(
        *passthrough, F.col("line").alias("value"), "reason")
    return events, quarantine


def parse_strict(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Parse lines into events and fail the job on an invalid line, naming it.

    The failure is an explicit ``raise_error`` inside a filter, so it happens whatever the
    session's ANSI setting is and cannot be pruned away by the optimizer.
    """
    parsed = with_parsed_fields(lines, text_col)
    message = F.concat(F.lit("invalid reading line (seq="), F.col("seq").cast("string"),
                       F.lit(", "), F.col("reason"), F.lit("): "), F.col("line"))
    guard = F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(message))
    keep = [c for c in parsed.columns if c not in ("line", "reason")]
    return parsed.filter(guard).select(*keep)


def repair_lines(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quarantined lines (``seq, value, reason``) into ``(events, quarantine)``.

    Lines are repaired whose damage is only in their formatting: ``;`` for every comma, white space
    around a number, a decimal point with zeros only, and a time in milliseconds. The device id is
    never changed. All other lines stay in quarantine as they are.
    """
    raw = F.col("value")
    line = F.when(F.instr(raw, ",") == 0, F.translate(raw, ";", ",")).otherwise(raw)

    def number(i: int) -> Column:
        bare = F.regexp_replace(F.get("_f", i), r"^[ \t\r]+|[ \t\r]+\z", "")
        return ascii_digits(F.regexp_replace(bare, r"\.0+\z", ""))

    fields = (quarantine.withColumn("_f", split_dropping_trailing(line, ","))
              .withColumns({"_ts": number(1), "_value": number(2)}))
    whole = F.when(F.col("_ts").rlike(r"^[+-]?[0-9]+\z"), F.col("_ts").try_cast("decimal(38,0)"))
    seconds = F.coalesce(ascii_int(F.col("_ts")), F.floor(whole / 1000).try_cast("int"))
    typed = fields.select("seq", "value", "reason", F.get("_f", 0).alias("id"),
                          F.size("_f").alias("_n"), seconds.alias("ts"),
                          ascii_int(F.col("_value")).alias("number"))
    repaired = F.coalesce((F.col("_n") >= 3) & F.col("ts").isNotNull() & F.col("number").isNotNull(),
                          F.lit(False))
    # As in the parser, a generator keeps filters from running the repair again.
    judged = typed.select("*", F.inline(F.array(F.struct(repaired.alias("_repaired")))))
    return (judged.filter("_repaired").select("seq", "id", "ts", F.col("number").alias("value")),
            judged.filter("not _repaired").select("seq", "value", "reason"))


def event_time(ts_seconds: Column) -> Column:
    """The instant ``ts`` seconds after the epoch; no 32-bit overflow for any int ``ts``."""
    return F.timestamp_seconds(ts_seconds.cast("long"))


def window_start_seconds(ts_seconds: Column, size_s: int) -> Column:
    """Epoch-aligned window start in seconds, flooring toward minus infinity."""
    ts = ts_seconds.cast("long")
    return ts - F.pmod(ts, F.lit(size_s).cast("long"))


def with_tumbling_window(events: DataFrame, size_s: int = 10, ts_col: str = "ts") -> DataFrame:
    """Add ``window_start`` / ``window_end`` timestamps and their epoch seconds ``_wstart``."""
    start = window_start_seconds(F.col(ts_col), size_s)
    return (events
            .withColumn("_wstart", start)
            .withColumn("window_start", F.timestamp_seconds(F.col("_wstart")))
            .withColumn("window_end", F.timestamp_seconds(F.col("_wstart") + size_s)))
