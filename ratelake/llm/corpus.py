"""Helpers for handling document table columns and materializing intermediate tables."""

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from ratelake.session import default_setting
from ratelake.storage import staging_path, staging_scope, store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Maximum number of 64-bit words (one per row) in a Bloom filter, regardless of the number of keys.
_FILTER_WORDS = 1 << 20


def alias_passthrough_columns(
    docs: DataFrame, used_columns: tuple[str, ...] = ("doc_id", "text")
) -> DataFrame:
    """Alias all but ``used_columns`` by position, to avoid name collisions with those or with temporary columns."""
    return docs.toDF(
        *[
            name if name in used_columns else f"extra_{index}"
            for index, name in enumerate(docs.columns)
        ]
    )


def restore_column_names(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` on rows derived from ``docs`` and drop temporary columns."""
    return rows.select(alias_passthrough_columns(docs).columns).toDF(*docs.columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return alias_passthrough_columns(docs).select(
        col("doc_id").cast("long"), col("text").cast("string")
    )


def document_key() -> Column:
    """Return a non-null join key that distinguishes texts with the same id. It sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def materialize(rows: DataFrame, label: str, options: dict | None = None) -> DataFrame:
    """Write ``rows`` to shared staging storage, where they survive executor loss, and clean up upstream shuffle files.

    Spark would otherwise keep the shuffle files of completed steps until garbage collection happens to run.
    """
    return _store_and_clean_up(rows, staging_path(rows.sparkSession, label), options)


def _store_and_clean_up(
    rows: DataFrame, path: str, options: dict | None = None
) -> DataFrame:
    with default_setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return store(
            rows,
            path,
            {"compression": "zstd", "parquet.block.size": 16 << 20, **(options or {})},
        )


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transform to materialize its result and then delete its intermediate staging tables."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **options) -> DataFrame:
        result_path = staging_path(rows.sparkSession, "result")
        with staging_scope():
            return _store_and_clean_up(step(rows, *args, **options), result_path)

    return wrapper


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those whose ``key`` may be in ``lookup`` and those whose key is not.

    The Bloom filter has a bounded size. Too many keys only increase the false positives that reach the exact join.
    """
    key_hash = xxhash64(key)
    word_idx = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (32, 40, 48)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", lit(1).cast("long"), pos) for pos in bit_positions],
    )
    bloom_filter = broadcast(
        lookup.groupBy(word_idx.alias("filter_word")).agg(
            bit_or(mask).alias("filter_bits")
        )
    )
    might_contain = (word_idx == col("filter_word")) & (
        mask.bitwiseAND(col("filter_bits")) == mask
    )
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def pick(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Prefilter large ``rows`` with a Bloom filter, then sort-merge join them to ``lookup``.

    ``lookup`` matches few rows but grows with the corpus, so it is not broadcast.
    """
    return split_by_bloom_filter(rows, lookup, key)[0].join(lookup.hint("merge"), key)
