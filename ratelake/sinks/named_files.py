"""Write and append to individual files with caller-specified names, which Spark's built-in writers cannot do.

Each file must be written by a single task, so text is generated, concatenated into chunks and compressed map-side,
before the shuffle. The writer task only streams the chunks out and never holds a whole file in memory.
"""

import gzip
import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    replace,
    udf,
    url_encode,
    when,
)

from ratelake.storage import qualify_path, spread, stage
from ratelake.task_files import appendable_size, append_at_offset, replace_file

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# File name length limit on common file systems. Object stores allow about 1,000 bytes for the entire key.
MAX_NAME_BYTES = 255


def encode_name_part(text: Column | str, max_bytes: int = MAX_NAME_BYTES) -> Column:
    """Percent-encode text for a file name, falling back to ``~`` plus its MD5 if the result exceeds ``max_bytes``."""
    encoded = replace(
        replace(url_encode(text), lit("+"), lit("%20")), lit("*"), lit("%2A")
    )
    return when(length(encoded) <= max_bytes, encoded).otherwise(
        concat(lit("~"), md5(text))
    )


def file_name(
    prefix: str, text: Column | str, extension: str, max_bytes: int = MAX_NAME_BYTES
) -> Column:
    return concat(
        lit(prefix),
        encode_name_part(text, max_bytes - len(prefix + extension)),
        lit(extension),
    )


def write_named_files(
    fragments: DataFrame, output_dir: str, compress: bool = False
) -> DataFrame:
    """Write the fragments' ``text`` to one file per ``name`` under ``output_dir``. Return ``name`` and ``path``.

    Fragments are ordered by ``section``. Within a section, fragments from the same partition keep their order.
    Each file is written atomically and overwrites any file with the same name, so task and job retries are idempotent.
    """
    return apply_additions(
        _build_chunks(fragments, compress).withColumn("offset", lit(0)), output_dir
    )


def create_empty_files(files: DataFrame) -> None:
    """Write an empty file at each fully qualified ``path``."""
    spread(files.select("path")).mapInArrow(
        _create_empty_file_batches, "path string"
    ).write.format("noop").mode("append").save()


def plan_appends(
    headers: DataFrame, fragments: DataFrame, output_dir: str
) -> DataFrame:
    """Return the chunks that append ``fragments`` to their files, each with its file's current end ``offset``.

    ``headers`` holds each file's ``name`` and header ``text``, which is written only to new files. An existing file
    must start with its header and end with a complete line; otherwise ``ValueError`` is raised and nothing is planned.
    """
    path = concat(lit(f"{qualify_path(fragments.sparkSession, output_dir)}/"), "name")
    offset = udf(appendable_size, "long", useArrow=True)(path, "text")
    files = stage(spread(headers).withColumn("offset", offset), "file-ends")
    if invalid_file := files.filter(isnull("offset")).select(path).first():
        raise ValueError(
            f"{invalid_file[0]} has other columns or a cut last line, so nothing was appended"
        )
    new_headers = files.filter("offset = 0").select(
        "name", lit(0).alias("section"), "text"
    )
    return _build_chunks(new_headers.union(fragments), compress=False).join(
        files.drop("text"), "name"
    )


def apply_additions(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write each file's chunks starting at its ``offset``. Reapplying materialized chunks is idempotent."""
    write = partial(_write_files, qualify_path(chunks.sparkSession, output_dir))
    sorted_chunks = chunks.repartition("name").sortWithinPartitions(
        "name", "section", "number"
    )
    return stage(
        sorted_chunks.mapInArrow(write, "name string, path string"), "written-files"
    )


def _build_chunks(fragments: DataFrame, compress: bool) -> DataFrame:
    schema = f"name string, section {fragments.schema['section'].dataType.simpleString()}, chunk binary"
    chunks = fragments.select("name", "section", "text").mapInArrow(
        partial(_concat_pieces, compress), schema
    )
    return chunks.withColumn("number", monotonically_increasing_id())


def _concat_pieces(
    compress: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = (
            pa.Table.from_batches([batch])
            .flatten()
            .append_column("row", [range(len(batch))])
        )
        keys = [name for name in rows.column_names if name not in ("text", "row")]
        groups = rows.group_by(keys, use_threads=False).aggregate(
            [("text", "list"), ("row", "min")]
        )
        texts = groups["text_list"].combine_chunks().cast(pa.list_(pa.binary()))
        chunks = pc.binary_join(texts, b"")
        if compress:
            chunks = pa.array(
                [
                    gzip.compress(chunk.as_buffer(), compresslevel=6, mtime=0)
                    for chunk in chunks
                ]
            )
        yield batch.select(["name", "section"]).take(
            groups["row_min"].combine_chunks()
        ).append_column("chunk", chunks)


def _create_empty_file_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            replace_file(path, ())
        yield batch


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for b in batches
        for row in zip(b["name"].to_pylist(), b["offset"].to_pylist(), b["chunk"])
    )
    for (name, offset), chunks in groupby(rows, itemgetter(0, 1)):
        append_at_offset(
            f"{root}/{name}", offset, (chunk.as_buffer() for _, _, chunk in chunks)
        )
        yield pa.record_batch({"name": [name], "path": [f"{root}/{name}"]})
