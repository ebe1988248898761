"""File-system access for sinks that manage files themselves (via ``pyarrow.fs``)."""

from __future__ import annotations

import re

import pyarrow.fs as pafs


def filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """The Arrow file system for a path or URI, and the path within it.

    Accepts plain paths, ``file:`` URIs as Spark writes them (``file:/x`` or ``file:///x``)
    and any URI Arrow understands (``hdfs://``, ``s3://``, ``gs://``, …).
    """
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + re.sub(r"^file:/*", "", path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def exists(fs: pafs.FileSystem, path: str) -> bool:
    return fs.get_file_info(path).type != pafs.FileType.NotFound
