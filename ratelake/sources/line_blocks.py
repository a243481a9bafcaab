"""Read text files as line-aligned blocks for parallel processing.

The input DataFrame has a ``file_id`` and either the file's ``content`` or its ``path`` and ``size``.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    sequence,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from ratelake.sources.listing import count_tasks
from ratelake.task_files import open_file, open_decompressed

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPLIT_BYTES = 32 << 20
_BLOCK_BYTES = 2 << 20
_COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)\z"


class LineBlockReader:
    """Splits ``files`` at deterministic boundaries, so one pass can use the results of a previous pass."""

    def __init__(self, files: DataFrame, split_bytes: int = SPLIT_BYTES):
        self.files = files
        self.block_bytes = min(split_bytes, _BLOCK_BYTES)
        self.splits = (
            None if "content" in files.columns else _plan_splits(files, split_bytes)
        )

    def first_lines(self) -> DataFrame:
        """Return each ``file_id`` with the ``text`` of its first line."""
        if self.splits is None:
            return self.files.select(
                "file_id", substring_index("content", "\n", 1).alias("text")
            )
        return self._read(
            self.splits.filter("start = 0").withColumn("stop", lit(1))
        ).drop("block")

    def blocks(self) -> DataFrame:
        """Return the ``file_id``, ``block`` and ``text`` of each block.

        Block IDs increase from 0. Only a file's last block may lack a trailing newline.
        """
        if self.splits is None:
            texts = regexp_extract_all(
                "content", lit(rf"(?s)\A\z|.{{1,{self.block_bytes}}}+[^\n]*+\n?"), 0
            )
            return self.files.select(
                "file_id", posexplode(texts).alias("block", "text")
            )
        return self._read(self.splits)

    def _read(self, splits: DataFrame) -> DataFrame:
        schema = StructType(
            [splits.schema["file_id"], *StructType.fromDDL("block long, text binary")]
        )
        blocks = splits.mapInArrow(partial(_read_splits, self.block_bytes), schema)
        return blocks.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _plan_splits(files: DataFrame, split_bytes: int) -> DataFrame:
    """Split files into byte ranges and distribute them across tasks.

    Compressed files are not splittable, so each gets a single range with a null ``stop``.
    """
    is_splittable = ~col("path").rlike(_COMPRESSED_SUFFIX_PATTERN)
    last_byte = when(is_splittable, greatest(col("size") - 1, lit(0))).otherwise(0)
    splits = (
        files.withColumn(
            "start", explode(sequence(lit(0), last_byte, lit(split_bytes)))
        )
        .withColumn(
            "stop",
            when(is_splittable, least(col("start") + split_bytes, last_byte + 1)),
        )
        .select(
            "file_id",
            "path",
            "start",
            "stop",
            (coalesce("stop", "size") - col("start")).alias("size"),
        )
    )
    return splits.repartition(count_tasks(splits, max(split_bytes, _BLOCK_BYTES)))


def _read_splits(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_id, split in zip(batch["file_id"], batch.to_pylist()):
            for offset, text in _read_line_blocks(
                split["path"], split["start"], split["stop"] or math.inf, block_bytes
            ):
                yield pa.record_batch(
                    {
                        "file_id": pa.repeat(file_id, 1),
                        "block": [offset],
                        "text": [text],
                    }
                )


def _read_line_blocks(
    path: str, start: int, stop: float, block_bytes: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(offset, block)`` for the lines that start within a byte range. An empty file yields one empty block."""
    with open_file(path, start - 1) if start else open_decompressed(path) as stream:
        offset = start and start - 1 + len(stream.readline())
        while offset < stop:
            text = stream.read(min(block_bytes, stop - offset) - 1) + stream.readline()
            if text or not offset:
                yield offset, text
            offset += len(text) or math.inf
