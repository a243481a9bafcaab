"""Distributed file listing.

Spark's built-in file index lives on the driver and skips empty files, which must be reported as corrupt deliveries.
This module lists directories in tasks instead. A task that reaches its directory limit returns the remaining
directories, which are redistributed across all tasks.
"""

import posixpath
import re
import sys
from collections import deque
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, regexp_replace
from pyspark.sql.pandas.types import from_arrow_schema

from ratelake.storage import qualify_path, stage
from ratelake.task_files import locate

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOLDERS_PER_TASK = 256
# A row with a null size is a pending directory that still has to be searched with its remaining glob.
_LISTING_SCHEMA = pa.schema(
    {
        "input": pa.string(),
        "path": pa.string(),
        "glob": pa.string(),
        "size": pa.int64(),
        "modified_ms": pa.int64(),
    }
)


def find_files(
    inputs: DataFrame, folders_per_task: int = FOLDERS_PER_TASK, glob: str = ""
) -> DataFrame:
    """List the ``path``, ``size`` and ``modified_ms`` of files at or under each ``input`` (a qualified path or glob).

    ``glob`` narrows the search within each input. Empty files are included. Names starting with ``_`` or ``.``
    match only when given literally. Literal names are looked up directly, without listing the parent directory.
    """

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = _walk_folders(
            (row for batch in batches for row in batch.to_pylist()), folders_per_task
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _LISTING_SCHEMA)
            for chunk in batched(entries, 10_000)
        )

    pending = inputs.select(
        "input", col("input").alias("path"), lit(glob).alias("glob")
    )
    listings = []
    while not listings or not pending.isEmpty():
        repartitioned = pending.repartition(
            inputs.sparkSession.sparkContext.defaultParallelism
        )
        listings.append(
            stage(
                repartitioned.mapInArrow(
                    list_partition, from_arrow_schema(_LISTING_SCHEMA)
                ),
                "listing",
            )
        )
        pending = listings[-1].where(isnull("size"))
    return reduce(DataFrame.union, listings).where(isnotnull("size")).drop("glob")


def require_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Run :func:`find_files` on a job's inputs and deduplicate the result. Raise if any pattern matches no files."""
    fs_uri, cwd = re.fullmatch(
        r"([^/]*(?://[^/]*)?)(.*)", qualify_path(spark, ".")
    ).groups()
    paths = [
        (
            p
            if re.match(r"[\w+.-]+:/", p)
            else fs_uri + posixpath.normpath(posixpath.join(cwd, p))
        )
        for p in patterns
    ]
    inputs = spark.createDataFrame(
        pa.table({"input": [re.sub(r"^file:/+", "file:/", path) for path in paths]})
    )
    files = find_files(inputs)
    if missing := inputs.join(files, "input", "left_anti").first():
        raise FileNotFoundError(f"no input at {missing.input}")
    return files.drop("input").distinct()


def parent_path(path: Column | str) -> Column:
    return regexp_replace(path, r"/[^/]*+\z", "")


def count_tasks(files: DataFrame, bytes_per_task: int) -> int:
    """Return the task count for rows that each represent ``size`` bytes: one per row, or fewer if sizes are small."""
    n_rows, n_bytes = files.select(count("*"), F.sum("size")).first()
    return max(
        1,
        min(
            n_rows,
            files.sparkSession.sparkContext.defaultParallelism
            + (n_bytes or 0) // bytes_per_task,
        ),
    )


def _walk_folders(roots: Iterator[dict], dir_budget: int) -> Iterator[dict]:
    for root in roots:
        pending_dirs = deque([root])
        while pending_dirs:
            directory = pending_dirs.popleft()
            for path, glob, info in _list_entries(
                directory["path"].removesuffix("/"), directory["glob"]
            ):
                entry = {"input": root["input"], "path": path, "glob": glob}
                if info.type == FileType.Directory and dir_budget:
                    pending_dirs.append(entry)
                    dir_budget -= 1
                elif info.type == FileType.Directory:
                    yield entry
                elif info.is_file and not glob:
                    yield entry | {
                        "size": info.size,
                        "modified_ms": (info.mtime_ns or 0) // 1_000_000,
                    }


def _list_entries(path: str, glob: str) -> Iterator[tuple[str, str, FileInfo]]:
    """Yield the file at ``path``, or the directory's children that match the first segment of ``glob``.

    A path that is neither a file nor a directory is expanded as a glob if it contains wildcards.
    """
    file_system, fs_path = locate(path)
    info = file_system.get_file_info(fs_path)
    if info.is_file:
        yield path, glob, info
    elif info.type == FileType.Directory:
        segment, _, remaining_glob = glob.partition("/")
        if segment and not re.search(r"[*?\[{]", segment):
            yield f"{path}/{segment}", remaining_glob, file_system.get_file_info(
                f"{fs_path}/{segment}"
            )
            return
        for child in file_system.get_file_info(FileSelector(fs_path)):
            if not child.base_name.startswith(("_", ".")) and _matches_glob(
                child.base_name, segment or "*"
            ):
                yield f"{path}/{child.base_name}", remaining_glob, child
    elif glob_match := re.fullmatch(r"(?s)([^*?\[{]*)/(.*[*?\[{].*)", path):
        yield from _list_entries(*glob_match.groups())


def _matches_glob(name: str, glob: str) -> bool:
    if brace_match := re.fullmatch(r"(?s)(.*)\{([^{}]*)\}(.*)", glob):
        return any(
            _matches_glob(name, brace_match[1] + option + brace_match[3])
            for option in brace_match[2].split(",")
        )
    return fnmatchcase(name, glob.replace("[^", "[!"))
