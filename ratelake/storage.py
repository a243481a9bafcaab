"""Shared scratch space and small file-system helpers for any Hadoop-compatible store."""

import math
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ratelake.session import run_together

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK = 500_000
_staged_in_scope: ContextVar[ExitStack | None] = ContextVar(
    "staged_in_scope", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"file:{_get_local_temp_dir().name}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a local temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="ratelake-", ignore_cleanup_errors=True)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{get_shared_root(spark)}/ratelake-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_dir(
    spark: SparkSession, parent: str | None = None, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a temporary directory path under ``parent`` or the shared directory, and delete it recursively on exit."""
    path = (
        f"{parent}/_draft-{uuid.uuid4().hex}" if parent else scratch_dir(spark, "draft")
    )
    try:
        yield path
    except BaseException:
        if not keep_on_error:
            _remove(spark, path)
        raise
    _remove(spark, path)


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete the tables staged in a ``with`` block or decorated job when it exits. Other tables are unaffected."""
    with ExitStack() as cleanup_stack:
        token = _staged_in_scope.set(cleanup_stack)
        cleanup_stack.callback(_staged_in_scope.reset, token)
        yield


def staging_path(spark: SparkSession, label: str) -> str:
    """Return a :func:`scratch_dir` path, registered for cleanup with the innermost :func:`staging_scope`, if any."""
    path = scratch_dir(spark, label)
    if cleanup_stack := _staged_in_scope.get():
        cleanup_stack.callback(_remove, spark, path)
    return path


def store(rows: DataFrame, path: str, options: dict | None = None) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage(rows: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared directory, so they are computed once and survive executor loss.

    This truncates lineage and gives the planner accurate size statistics. A staged table is broadcast
    only if it is below Spark's broadcast threshold. Otherwise it gets a plain shuffle join whose skewed
    keys adaptive query execution can split, which it cannot do for a join fed directly by an aggregation.
    """
    return store(rows, staging_path(rows.sparkSession, label), options)


def stage_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Stage independent tables concurrently, using their keyword names as labels."""
    spark = next(iter(tables.values())).sparkSession
    return run_together(
        spark, *[partial(stage, df, label) for label, df in tables.items()]
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks needed to use every core with at most ``ROWS_PER_TASK`` rows per task."""
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(1)
        .select([lit(None).cast(f.dataType).alias(f.name) for f in fields])
        .limit(0)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _remove(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def rename(spark: SparkSession, draft: str, path: str) -> None:
    """Move a completed file or directory to its final path. An existing destination is never overwritten."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"another writer created {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())
