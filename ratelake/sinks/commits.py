"""Atomic output commits that never delete data written by earlier runs.

Every write goes to a new directory. It is published by a numbered marker in ``_commits``, which records the directory
and how many earlier runs remain visible. If a job fails midway, readers therefore still see the previous state.
Concurrent writers to the same output directory are not supported.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from ratelake.storage import (
    create_text,
    empty_table,
    exists,
    read_text,
    rename,
    temporary_dir,
)

_ROWS_TABLE = "rows"
# With at least this many unread markers, read them in a Spark job instead of one at a time.
_MARKER_COUNT_THRESHOLD = 32


class OutputFolder:
    """An output directory of runs, each containing a set of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._n_markers, self._runs = 0, {}

    def begin(self) -> str:
        """Return the path for a new run. Data written there is not visible until :meth:`commit`."""
        return f"{self.root}/run-{uuid.uuid4().hex[:12]}"

    def commit(
        self,
        run_dir: str,
        tables: Iterable[str],
        append: bool = False,
        n_kept: int | None = None,
    ) -> None:
        """Publish a run's tables, replacing earlier runs. With ``append``, keep all of them or the first ``n_kept``."""
        visible_runs = self._visible_runs()
        new_runs = {run_dir.rpartition("/")[2]: list(tables)}
        if new_runs == visible_runs or (
            append and n_kept is None and new_runs.items() <= visible_runs.items()
        ):
            return
        create_text(
            self.spark,
            self._marker(1),
            json.dumps({"runs": new_runs, "n_kept": n_kept if append else 0}),
        )

    def claim(self, stream_id: str) -> None:
        """Reserve the directory for one stream. Another stream would reuse batch IDs and lose or duplicate rows."""
        if not exists(self.spark, path := f"{self.root}/_commits/stream"):
            create_text(self.spark, path, stream_id)
        elif read_text(self.spark, path) != stream_id:
            raise ValueError(
                f"{self.root} was written with another checkpoint: restore that, or use a new output"
            )

    def commit_once(
        self,
        name: str,
        tables: Sequence[str],
        write: Callable[[str], None],
        append: bool,
    ) -> None:
        """Commit the named run idempotently, calling ``write`` with a staging directory if the run does not exist."""
        run_dir = f"{self.root}/run-{name}"
        if not exists(self.spark, run_dir):
            with temporary_dir(self.spark, self.root) as staging_dir:
                write(staging_dir)
                rename(self.spark, staging_dir, run_dir)
        self.commit(run_dir, tables, append)

    def paths(self, table: str) -> list[str]:
        """Return the table's path in each visible run that contains it, oldest first."""
        return [
            f"{self.root}/{run}/{table}"
            for run, tables in self._visible_runs().items()
            if table in tables
        ]

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table across all visible runs."""
        return self.spark.read.parquet(*self.paths(table))

    def _marker(self, offset: int) -> str:
        return f"{self.root}/_commits/{self._n_markers + offset:010d}.commit"

    def _visible_runs(self) -> dict[str, list[str]]:
        """Return the visible runs and their tables. Markers are immutable, so each is applied only once."""
        for marker in map(json.loads, self._unread_markers()):
            if (n_kept := marker.get("n_kept", 0)) is not None:
                self._runs = dict(islice(self._runs.items(), n_kept))
            self._runs |= marker["runs"]
            self._n_markers += 1
        return self._runs

    def _unread_markers(self) -> Iterator[str]:
        if exists(self.spark, self._marker(_MARKER_COUNT_THRESHOLD)):
            markers = self.spark.read.text(f"{self.root}/_commits/*.commit").select(
                "_metadata.file_name", "value"
            )
            yield from [
                text for _, text in sorted(markers.collect())[self._n_markers :]
            ]
        while exists(self.spark, self._marker(1)):
            yield read_text(self.spark, self._marker(1))


class KeyedTable:
    """A merge-on-read table of Parquet batches in commit order. Each key resolves to the rows of its latest batch.

    An upsert writes only its own rows. Above ``max_layers`` batches, all but the first are merged into one. That
    cost grows with the changes since the first batch, so call :meth:`compact` on heavily updated tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: list[str],
        max_layers: int = 8,
    ):
        self.spark = spark
        self.folder = OutputFolder(spark, root)
        self.keys = keys
        self.max_layers = max_layers
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def read(self) -> DataFrame:
        if batch_paths := self.folder.paths(_ROWS_TABLE):
            return (
                self._latest(batch_paths)
                .filter(col("is_removed").isNull())
                .drop("is_removed")
            )
        return empty_table(self.spark, self.schema)

    def versions(self) -> DataFrame:
        """Return current and superseded rows with their ``batch`` number. Tombstones have ``is_removed`` set."""
        if batch_paths := self.folder.paths(_ROWS_TABLE):
            return reduce(DataFrame.union, self._numbered(batch_paths))
        return empty_table(self.spark, self._stored_schema()).withColumn(
            "batch", lit(0)
        )

    def upsert(self, rows: DataFrame, removed: DataFrame | None = None) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys, and delete older rows for ``removed`` keys."""
        batch = rows.select(self.schema.names)
        if removed is not None:
            tombstones = removed.select(*self.keys, lit(True).alias("is_removed"))
            batch = batch.unionByName(tombstones, allowMissingColumns=True)
        if not batch.isEmpty():
            self.add_batch(batch)

    def add_batch(self, batch: DataFrame) -> None:
        """Like :meth:`upsert`, for one DataFrame evaluated once. If present, ``is_removed`` must be true or null."""
        self._write(batch)
        if len(batch_paths := self.folder.paths(_ROWS_TABLE)) > self.max_layers:
            self._write(self._latest(batch_paths[1:]).hint("rebalance"), n_kept=1)

    def compact(self) -> None:
        """Rewrite the table as a single batch containing only its current rows."""
        self._write(self.read().hint("rebalance"), n_kept=0)

    def _write(self, batch: DataFrame, n_kept: int | None = None) -> None:
        run_dir = self.folder.begin()
        batch.write.parquet(f"{run_dir}/{_ROWS_TABLE}")
        self.folder.commit(run_dir, [_ROWS_TABLE], append=True, n_kept=n_kept)

    def _stored_schema(self) -> StructType:
        return StructType(list(self.schema)).add("is_removed", "boolean")

    def _numbered(self, batch_paths: list[str]) -> list[DataFrame]:
        reader = self.spark.read.schema(self._stored_schema())
        return [
            reader.parquet(path).withColumn("batch", lit(n))
            for n, path in enumerate(batch_paths)
        ]

    def _latest(self, batch_paths: list[str]) -> DataFrame:
        base, *deltas = self._numbered(batch_paths)
        if not deltas:
            return base.drop("batch")
        deltas = reduce(DataFrame.union, deltas)
        key = struct(*self.keys)
        latest_batches = deltas.groupBy(key.alias("changed_key")).agg(
            F.max("batch").alias("latest_batch")
        )
        is_superseded = (key == col("changed_key")) & (
            col("batch") < col("latest_batch")
        )
        return (
            base.union(deltas)
            .join(latest_batches, is_superseded, "left_anti")
            .drop("batch")
        )
