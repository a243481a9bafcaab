"""Token ids stored as Parquet list columns, in a layout optimized for selective reads.

``tokens/`` has one row per document and one file per shard, a range of document ids. Row groups and pages are
small and sorted, and Parquet's page index records their min/max values, so a filter on the id or the position
reads only a few pages. A query that omits ``token_ids`` reads no token data. ``shards/`` has one row per
shard with its offset in the token stream; it is written last, so a store without it is incomplete.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, struct, xxhash64
from pyspark.sql.types import StructType

from ratelake.llm.arrays import to_list_array
from ratelake.llm.corpus import alias_passthrough_columns
from ratelake.llm.tasks import map_arrow_batches, rebatch_by_text_size
from ratelake.llm.tokens import get_encoder, read_tokenizer

_TOKEN_SCHEMA = (
    "shard int, shard_start long, shard_stop long, n_tokens long, token_ids array<int>"
)


@dataclass(frozen=True)
class StorageLayout:
    """Parquet layout for token ids. ``dictionary`` bit-packs dictionary indices; ``delta`` bit-packs differences."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def writer_options(self) -> dict:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # Version 2 pages delta-encode integers wherever dictionary encoding is not used.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    metadata: Sequence[str] = (),
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each text in full, append ``end_id`` and write a new store at ``path``, sorted by ``doc_id``.

    The columns listed in ``metadata`` are kept in a struct of that name. A null or empty text is stored as just
    ``end_id``. Null ids sort last. Rows with duplicate ids are all stored, in a deterministic order. Empty input
    produces an empty store. A single document's token ids must fit in one row (2 GB).
    """
    definition = read_tokenizer(tokenizer_path)
    aliased_df = alias_passthrough_columns(docs)
    metadata_fields = [
        aliased_df[docs.columns.index(name)].alias(name) for name in metadata
    ]
    metadata_cols = (
        [struct(*metadata_fields).alias("metadata")] if metadata_fields else []
    )
    input_df = aliased_df.select(
        col("doc_id").cast("long"), *metadata_cols, col("text").cast("string")
    )
    # The text hash reduces skew by spreading a heavily duplicated or null id over several shards.
    sort_keys = [col("doc_id").asc_nulls_last(), "text_hash"]
    sorted_df = (
        input_df.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    passthrough_schema = input_df.drop("text").schema

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in rebatch_by_text_size(batches):
            ids = get_encoder(definition).encode(batch["text"]).ended_with(end_id)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "shard_start": token_offset + ids.bounds[:-1],
                    "shard_stop": token_offset + ids.bounds[1:],
                    "n_tokens": np.diff(ids.bounds),
                    "token_ids": to_list_array(*ids),
                }
            )
            token_offset += ids.bounds[-1]

    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(_TOKEN_SCHEMA).fields
    )
    map_arrow_batches(sorted_df, encode_shard, schema).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")
    _build_shard_index(docs.sparkSession.read.parquet(f"{path}/tokens")).write.parquet(
        f"{path}/shards"
    )


def _build_shard_index(tokens: DataFrame) -> DataFrame:
    """Compute per-shard totals and start offsets. The single-partition window only sees one row per file."""
    shards = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id``, any ``metadata``, ``n_tokens``, ``token_ids`` and ``start``, the global token offset."""
    return _with_global_offsets(
        spark.read.parquet(f"{path}/tokens"), spark.read.parquet(f"{path}/shards")
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the range ``[start, stop)`` of the token stream as ``doc_id``, ``start`` and ``token_ids``."""
    shards = spark.read.parquet(f"{path}/shards")
    matching_shards = shards.filter(
        (col("start") < stop) & (col("start") + col("n_tokens") > start)
    )
    first, last = matching_shards.select(
        F.min(struct("shard", "start")), F.max(struct("shard", "start"))
    ).first()
    predicate = lit(False)
    if first and start < stop:
        shard = col("shard")
        after_start = (shard > first.shard) | (
            (shard == first.shard) & (col("shard_stop") > start - first.start)
        )
        before_stop = (shard < last.shard) | (
            (shard == last.shard) & (col("shard_start") < stop - last.start)
        )
        predicate = after_start & before_stop
    slice_start = greatest("start", lit(start))
    slice_stop = least(col("start") + col("n_tokens"), lit(stop))
    ids = F.slice(
        "token_ids",
        (slice_start - col("start") + 1).cast("int"),
        (slice_stop - slice_start).cast("int"),
    )
    tokens = _with_global_offsets(
        spark.read.parquet(f"{path}/tokens").filter(predicate), matching_shards
    )
    return tokens.select("doc_id", slice_start.alias("start"), ids.alias("token_ids"))


def _with_global_offsets(tokens: DataFrame, shards: DataFrame) -> DataFrame:
    joined_df = tokens.join(shards.select("shard", "start"), "shard")
    return joined_df.withColumn("start", col("start") + col("shard_start")).drop(
        "shard", "shard_start", "shard_stop"
    )
