"""Helpers for running NumPy and Arrow code on size-bounded batches inside Spark tasks."""

import ctypes
import gc
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from functools import cache, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratelake.storage import create_file, scratch_dir

SLICE_BYTES = 2 << 20
# Fixed overhead counted per row, so that a batch of empty texts is bounded too.
_ROW_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNITS_PER_TASK = 4
# Beyond this cap, a larger corpus increases the work per task instead of the task count.
MAX_TASKS = 1 << 17
_stage_caches = []


def cache_per_stage(make: Callable) -> Callable:
    """Cache the latest result of ``make`` across tasks, until the worker moves to another Spark stage."""
    _stage_caches.append(lru_cache(maxsize=1)(make))
    return _stage_caches[-1]


@lru_cache(maxsize=1)
def _enter_stage(_stage_id: int) -> None:
    for cached_func in _stage_caches:
        cached_func.cache_clear()
    gc.collect()
    _release_freed_memory()


def _release_freed_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError, OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)


@cache
def ship_package(spark: SparkSession) -> None:
    """Make this library importable on executors, unless it was already submitted as an archive."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for module in sorted(package_dir.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{scratch_dir(spark, package_dir.name)}.zip"
    create_file(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def get_num_partitions(spark: SparkSession, n_units: int) -> int:
    """Return a shuffle partition count targeting a few blocks or shards each, to keep task size bounded."""
    return min(
        max(n_units // _UNITS_PER_TASK, spark.sparkContext.defaultParallelism),
        MAX_TASKS,
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows in order, ending each batch with the row that brings its ``text`` size to ``max_bytes``."""
    buffered, remaining_bytes = [], max_bytes
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"].cast(pa.large_binary()))
            .fill_null(0)
            .to_numpy()
            + _ROW_BYTES
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        start = 0
        while start < len(batch):
            stop = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            buffered.append(batch.slice(start, stop - start))
            remaining_bytes -= offsets[stop] - offsets[start]
            start = stop
            if remaining_bytes <= 0:
                yield pa.concat_batches(buffered)
                buffered, remaining_bytes = [], max_bytes
    if buffered:
        yield pa.concat_batches(buffered)


def map_arrow_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` while limiting memory use outside the JVM heap.

    The Arrow batch size is set to ``SLICE_BYTES`` unless the session already configures it, because each task would
    otherwise hold several times Spark's default size. Workers release freed memory before idling between tasks.
    """

    def run_with_cleanup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _enter_stage(TaskContext.get().stageId())
        yield from func(batches)
        _release_freed_memory()

    spark = df.sparkSession
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, SLICE_BYTES)
    return df.mapInArrow(run_with_cleanup, schema)


def map_text_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: StructType | str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each batch from :func:`rebatch_by_text_size`. It must return a dict of ``schema``'s columns."""
    return map_arrow_batches(
        df,
        lambda batches: (
            pa.record_batch(func(batch))
            for batch in rebatch_by_text_size(batches, max_bytes)
        ),
        schema,
    )
