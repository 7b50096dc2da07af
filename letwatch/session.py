"""Helpers for Spark sessions, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from letwatch.sinks.files import ControlFile

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Raw text compresses so well that 1 MB of Parquet can hold enough rows for a whole task.
    "spark.sql.files.openCostInBytes": "512k",
    # A build compiles several hundred stages. Cache them in one class loader to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Streaming jobs keep one state row per listing, so state must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied to all Parquet writes. zstd produces much smaller files than Spark's default, Snappy.
PARQUET_OPTIONS = {"parquet.compression": "zstd"}
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. `master` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("letwatch")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    sc = spark.sparkContext
    if sc.master.startswith("local") and not sc.getConf().contains(
        _SHUFFLE_PARTITIONS_SETTING
    ):
        # Streaming cannot coalesce shuffle partitions and would run 200 tasks per micro-batch.
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, sc.defaultParallelism)
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` and apply config `overrides` to the clone, leaving other jobs unaffected."""
    clone = spark.newSession()
    inherited_conf = dict(spark.conf.getAll.items() - clone.conf.getAll.items())
    for key, value in {**inherited_conf, **overrides}.items():
        if clone.conf.isModifiable(key) or not key.startswith("spark."):
            clone.conf.set(key, value)
    return clone


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING))


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a new folder that every executor can reach, beneath `spark.checkpoint.dir`.

    The new folder is removed when the application ends. Only a single-machine session may leave the
    setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="letwatch-"))
        root = sc.getCheckpointDir()
    path = f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    ControlFile(spark, path).create_temporary_folder()
    return path


def materialize(rows: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """Write `rows` to shared scratch storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer the
    actual data size instead of an estimate.
    """
    spark = rows.sparkSession
    path = f"{scratch_folder(spark, label)}/rows"
    rows.write.options(maxRecordsPerFile=rows_per_file, **PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block. Partitions lost to executor failure are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it completes.

    Otherwise they remain on executor disks until the JVM garbage-collects the query plan.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, so that small jobs can use idle task slots."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def summary_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from literal rows, such as one status per table.

    Passing the rows through Arrow embeds them in the plan, so reads start no Python workers.
    """
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
