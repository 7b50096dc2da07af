"""List and read directory trees containing large numbers of small files.

Spark's built-in reader launches a task per subfolder and collects all paths on the driver, and an
archive has one subfolder per download. This module distributes the subfolders across a few tasks
and keeps the listing in a DataFrame. Folders with few entries fall back to Spark's reader.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from letwatch.session import materialize
from letwatch.sinks.files import ControlFile
from letwatch.tasks import Batches, resolve_file_system, prefetch_batches

_ENTRY_SCHEMA = "path string, modified bigint, size bigint"
_ENTRIES_PER_BATCH = 10_000
_BATCH_BYTES = 4 << 20
_TASK_BYTES = 32 << 20
# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 4 << 10
# Spark lists up to this many subfolders on the driver, without launching tasks.
_FEW_ENTRIES = 32


class Folder:
    """Reads the files under `<root>/<name>`. Like Spark, it skips hidden and empty files."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self._spark, self._path = spark, f"{root}/{name}"
        self._root = ControlFile(spark, root).uri().rstrip("/")
        self._listed = (
            _list_files(spark, self._root, name) if _is_open(self._root) else None
        )

    def paths(self) -> DataFrame:
        """Return each file's `path` relative to the root, without opening any files."""
        return (self._scanned("*") if self._listed is None else self._listed).select(
            "path"
        )

    def files(self, pattern: str) -> DataFrame:
        """Return `path`, `modified_at` and `file_bytes` for file names matching a `*` glob."""
        files_df = (
            self._scanned(pattern) if self._listed is None else self._opened(pattern)
        )
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        modified_utc = F.timestamp_add("SECOND", F.col("modified"), epoch)
        return files_df.select("path", modified_utc.alias("modified_at"), "file_bytes")

    def _opened(self, pattern: str) -> DataFrame:
        root = self._root
        matched_df = self._listed.filter(_file_name_matches(pattern))
        (cost,) = matched_df.agg(
            F.zeroifnull(F.sum(F.col("size") + _OPEN_COST_BYTES))
        ).first()
        num_tasks = max(
            math.ceil(cost / _TASK_BYTES), self._spark.sparkContext.defaultParallelism
        )
        return matched_df.repartition(num_tasks, "path").mapInArrow(
            lambda batches: _read(batches, root),
            "path string, modified bigint, file_bytes binary",
        )

    def _scanned(self, pattern: str) -> DataFrame:
        """Like `_opened`, but use Spark's reader, which also supports stores that Arrow cannot."""
        files_df = self._spark.read.load(
            self._path, "binaryFile", recursiveFileLookup=True, pathGlobFilter=pattern
        )
        return files_df.select(
            F.substr("path", F.lit(len(self._root) + 2)).alias("path"),
            F.unix_seconds("modificationTime").alias("modified"),
            F.col("content").alias("file_bytes"),
        )


def _is_open(root: str) -> bool:
    """Return whether Arrow, which lacks Hadoop's mounts and credentials, can access the folder."""
    try:
        file_system, base = resolve_file_system(root)
        return file_system.get_file_info(base).type == fs.FileType.Directory
    except (OSError, pa.ArrowException):
        return False


def _file_name_matches(pattern: str) -> Column:
    regex = ".*".join(rf"\Q{part}\E" for part in pattern.split("*"))
    return F.substring_index("path", "/", -1).rlike(rf"(?s)\A{regex}\z")


def _list_files(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Return a materialized recursive file listing, or None if there are few top-level entries."""

    def list_children(batches: Batches) -> Batches:
        file_system, base = resolve_file_system(root)
        for _ in batches:
            yield from _to_entry_batches(
                _list_visible_entries(file_system, f"{base}/{name}"), base
            )

    def list_descendants(batches: Batches) -> Batches:
        file_system, base = resolve_file_system(root)
        for batch in prefetch_batches(batches):
            children = (
                file_system.get_file_info(f"{base}/{p}")
                for p in batch["path"].to_pylist()
            )
            yield from _to_entry_batches(_walk_files(file_system, children), base)

    paths = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_children, _ENTRY_SCHEMA)
        .select("path")
    )
    paths = materialize(paths, "entries")
    if paths.count() <= _FEW_ENTRIES:
        return None
    repartitioned_df = paths.repartition(spark.sparkContext.defaultParallelism, "path")
    return materialize(
        repartitioned_df.mapInArrow(list_descendants, _ENTRY_SCHEMA), "listing"
    )


def _list_visible_entries(
    file_system: fs.FileSystem, folder: str
) -> Iterator[fs.FileInfo]:
    for entry in file_system.get_file_info(fs.FileSelector(folder)):
        name = entry.base_name
        is_temporary = (name.startswith("_") and "=" not in name) or name.endswith(
            "._COPYING_"
        )
        if not (is_temporary or name.startswith(".")):
            yield entry


def _walk_files(
    file_system: fs.FileSystem, entries: Iterable[fs.FileInfo]
) -> Iterator[fs.FileInfo]:
    for entry in entries:
        if entry.type == fs.FileType.Directory:
            yield from _walk_files(
                file_system, _list_visible_entries(file_system, entry.path)
            )
        elif entry.size:
            yield entry


def _to_entry_batches(entries: Iterable[fs.FileInfo], base: str) -> Batches:
    def to_row(entry: fs.FileInfo) -> tuple:
        mtime_seconds = (entry.mtime_ns or 0) // 10**9
        return entry.path.removeprefix(f"{base}/"), mtime_seconds, entry.size or 0

    for rows in batched(map(to_row, entries), _ENTRIES_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), names=["path", "modified", "size"])


def _read(batches: Batches, root: str) -> Batches:
    file_system, base = resolve_file_system(root)
    for batch in prefetch_batches(batches):
        contents, buffered_bytes = [], 0
        for num_read, path in enumerate(batch["path"].to_pylist(), 1):
            with file_system.open_input_file(f"{base}/{path}") as file:
                contents.append(file.read())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BATCH_BYTES or num_read == len(batch):
                files = batch.slice(
                    num_read - len(contents), len(contents)
                ).drop_columns("size")
                yield files.append_column("file_bytes", pa.array(contents, pa.binary()))
                contents, buffered_bytes = [], 0
