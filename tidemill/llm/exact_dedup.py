"""Exact deduplication: group by a 128-bit content hash, then compare the texts themselves.

Texts are grouped by (hash, text), which compares bytes and combines copies before the shuffle,
so a text that makes up a third of the corpus costs one row per task. Rows then find their group
by the hash and the text's SHA-256, so no text is shuffled twice and texts that collide in the
hash stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemill.llm.words import ascii_lower, keep_rows

# The same result as a DuckDB statement over the ``documents`` table.
EXACT_GROUPS_SQL = """
with normal as (
    select doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') as text
    from documents)
select doc_id,
       max(doc_id) over same as keep_id,
       count(*) over same as group_size,
       doc_id = max(doc_id) over same as kept,
       sha256(text) as text_sha256
from normal
window same as (partition by text)
"""


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def exact_groups(docs: DataFrame, keep: str = "largest", digest=content_hash,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with its group of equal texts and the id that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. ``keep`` says
    whether the ``largest`` or the ``smallest`` id of a group stays. Rows that repeat an id and
    its text are all in the group and all marked as kept; null ids are never chosen unless the
    group has no other, and then ``keep_id`` is null and all its rows are kept. Columns other
    than the two named ones are ignored; an empty table gives an empty result.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``.
    """
    normal = docs.select(F.col(id_col).alias("doc_id"),
                         ascii_lower(F.col(text_col)).alias("normal"))
    chosen = {"largest": F.max, "smallest": F.min}[keep]("doc_id")
    sha256 = F.sha2("normal", 256).alias("text_sha256")
    groups = (normal.groupBy(digest(F.col("normal")).alias("hash"), "normal")
              .agg(chosen.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
              .select("hash", sha256, "keep_id", "group_size"))
    rows = normal.select("doc_id", digest(F.col("normal")).alias("hash"), sha256)
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def unique_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id, text`` and any other columns) with one row of each group of equal texts,
    that of the largest id."""
    sha256 = "__text_sha256"
    kept = exact_groups(docs).where("kept").withColumnRenamed("text_sha256", sha256)
    return keep_rows(docs.withColumn(sha256, F.sha2(ascii_lower(F.col("text")), 256)), kept,
                     "doc_id", sha256).drop(sha256)
