"""Idempotent table writes keyed by micro-batch id.

Two patterns make ``foreachBatch`` output exactly-once without a transactional table format:

* **Per-batch folders.** Batch ``b`` publishes ``<root>/batch_id=<b>`` once. A replayed batch
  finds the folder already published and writes nothing, so nothing doubles.
* **Versioned snapshots** for tables that are merged or upserted: batch ``b`` reads the
  newest committed version older than ``b``, merges its increment, and publishes version
  ``b`` (a ``v=<b>`` folder). Replaying ``b`` would produce the same version from the same
  base, so an existing one is kept. Readers take the newest committed version.

A folder is published by writing it under a hidden name (``_attempt-…``, which readers skip)
and renaming it into place, so readers never see a half-written batch and no earlier output is
ever deleted.

The storage must be able to rename folders, as HDFS and network mounts are; S3 through Arrow
is not.
"""

from __future__ import annotations

import pyarrow.fs as pafs
import uuid

from pyspark.sql import DataFrame, SparkSession

from tidemill.sinks.paths import exists, filesystem


def batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def publish_once(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> bool:
    """Write ``df`` as the folder ``<root>/<name>`` unless it is already published.

    Returns whether this call published it.
    """
    fs, base = filesystem(root)
    final = f"{base}/{name}"
    if exists(fs, final):
        return False
    attempt = f"_attempt-{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{root}/{attempt}")
    if exists(fs, final):
        return False  # a concurrent attempt won; this attempt's folder stays hidden
    fs.move(f"{base}/{attempt}", final)
    return True


def write_batch(df: DataFrame, root: str, batch_id, fmt: str = "parquet") -> bool:
    """Publish one micro-batch's rows as its own folder; a replay writes nothing."""
    return publish_once(df, root, f"batch_id={batch_id}", fmt)


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All per-batch folders of ``root`` as one table (without the ``batch_id`` column)."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema + ", batch_id string")
    return reader.parquet(root).drop("batch_id")


def committed_versions(root: str) -> list[int]:
    fs, base = filesystem(root)
    if fs.get_file_info(base).type == pafs.FileType.NotFound:
        return []
    versions = []
    for info in fs.get_file_info(pafs.FileSelector(base)):
        name = info.base_name
        if info.type == pafs.FileType.Directory and name.startswith("v="):
            versions.append(int(name[2:]))
    return sorted(versions)


def latest_before(root: str, batch_id: int | None = None) -> int | None:
    versions = [v for v in committed_versions(root) if batch_id is None or v < batch_id]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root}/v={version}")


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    version = latest_before(root)
    if version is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return read_version(spark, root, version)


def write_version(df: DataFrame, root: str, version: int) -> bool:
    return publish_once(df, root, f"v={version}")
