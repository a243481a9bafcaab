"""Exact token counts, with very large documents distributed across tasks using overlap resynchronisation.

A long text is split into overlapping chunks that are encoded independently, with offsets. Tokenization may be wrong
near the edges of a chunk. However, a tokenizer scans for pre-tokens from left to right and never merges across them,
so once two scans start a pre-token at the same position they agree from there on. The first chunk starts correctly,
so a boundary it shares with the second, away from both edges, proves the second correct from that position, and so on.
Counts are merged at these sync points. If two adjacent chunks have no sync point, the document is retried with a
larger overlap, in the worst case as a single chunk.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    count,
    isnotnull,
    isnull,
    lead,
    make_valid_utf8,
    map_keys,
    monotonically_increasing_id,
    when,
)
from tokenizers import Encoding

from ratelake.llm.corpus import select_id_and_text, materialize
from ratelake.llm.tasks import map_text_slices, map_arrow_batches
from ratelake.llm.tokens import get_encoder, read_tokenizer

_WIDENING_FACTOR = 8
_DOCUMENT_SCHEMA = "doc_id long, n_bytes long"
_BOUNDARIES_TYPE = pa.map_(pa.int64(), pa.int64())


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_chars: int = 32_768, overlap: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for every row, as if ``tokenizers`` had encoded the whole text.

    No special tokens are added, and any that appear in a text are counted as the library counts them. A null or empty
    text has zero bytes and tokens. Rows with a null or duplicate id are counted separately. Texts longer than
    ``chunk_chars`` are encoded in chunks with an initial overlap of ``overlap`` characters.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("chunk_chars and overlap must be positive")
    definition = read_tokenizer(tokenizer_path)
    count_short_texts = partial(_count_single_chunk_tokens, definition, chunk_chars)
    initial_counts = map_text_slices(
        select_id_and_text(docs),
        count_short_texts,
        f"{_DOCUMENT_SCHEMA}, n_tokens long, text string",
    )
    initial_counts = materialize(
        initial_counts.withColumn("row", monotonically_increasing_id()), "token-counts"
    )
    attempts = [initial_counts]
    pending = long_texts = initial_counts.filter(isnull("n_tokens"))
    while not attempts[-1].filter(isnull("n_tokens")).isEmpty():
        merged_counts = materialize(
            _count_chunked_tokens(
                pending, definition, max(chunk_chars, overlap), overlap
            ),
            "spliced-counts",
        )
        attempts.append(merged_counts)
        pending = long_texts.join(
            merged_counts.filter(isnull("n_tokens")), "row", "left_semi"
        )
        overlap *= _WIDENING_FACTOR
    counts = reduce(
        DataFrame.union,
        [attempt.select("doc_id", "n_bytes", "n_tokens") for attempt in attempts],
    )
    return counts.filter(isnotnull("n_tokens"))


def _count_single_chunk_tokens(
    definition: str, chunk_chars: int, docs: pa.RecordBatch
) -> dict:
    """Count tokens in texts that fit in one chunk, and pass longer texts through with a null count."""
    texts = docs["text"].fill_null("")
    is_long = pc.greater(pc.utf8_length(texts), chunk_chars)
    n_tokens = np.diff(
        get_encoder(definition).encode(pc.if_else(is_long, None, texts)).bounds
    )
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": pc.binary_length(texts).cast(pa.int64()),
        "n_tokens": pc.if_else(is_long, None, n_tokens),
        "text": pc.if_else(is_long, texts, None),
    }


def _count_chunked_tokens(
    docs: DataFrame, definition: str, stride: int, overlap: int
) -> DataFrame:
    """Return one row per document, with a null count if any pair of adjacent chunks has no sync point."""
    chunk_key_schema = f"row long, {_DOCUMENT_SCHEMA}, offset long"
    texts = docs.select(
        "row", "doc_id", "n_bytes", make_valid_utf8("text").alias("text")
    )
    chunks = map_arrow_batches(
        texts,
        partial(_split_into_chunks, stride, overlap),
        f"{chunk_key_schema}, text string",
    )
    encoded = map_text_slices(
        chunks.repartition("row", "offset"),
        partial(_encode_chunks, definition, stride, overlap),
        f"{chunk_key_schema}, n_tokens long, head map<long,long>, tail map<long,long>",
    )
    next_head = lead("head").over(Window.partitionBy("row").orderBy("offset"))
    sync_point = array_min(array_intersect(map_keys("tail"), map_keys(next_head)))
    partial_count = when(next_head.isNull(), col("n_tokens")).otherwise(
        col("tail")[sync_point] - next_head[sync_point]
    )
    total = when(count("share") == count("*"), F.sum("share"))
    return (
        encoded.withColumn("share", partial_count)
        .groupBy("row", "doc_id", "n_bytes")
        .agg(total.alias("n_tokens"))
    )


def _split_into_chunks(
    stride: int, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in batches:
        for row_index, value in enumerate(docs["text"]):
            text = value.as_py()
            offsets = range(0, max(len(text) - overlap, 1), stride)
            chunks = docs.drop_columns("text").take([row_index] * len(offsets))
            chunk_texts = [
                text[offset : offset + stride + overlap] for offset in offsets
            ]
            yield chunks.append_column(
                "offset", pa.array(offsets, pa.int64())
            ).append_column("text", pa.array(chunk_texts))


def _encode_chunks(
    definition: str, stride: int, overlap: int, chunks: pa.RecordBatch
) -> dict:
    tokenizer = get_encoder(definition).tokenizer
    # A chunk edge may split a special token, whose fragments then look like ordinary text.
    margin = max(
        [
            1,
            *(
                len(token.content)
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    counts, heads, tails = [], [], []
    for offset, text in zip(chunks["offset"].to_pylist(), chunks["text"].to_pylist()):
        encoding = tokenizer.encode(text, add_special_tokens=False)
        counts.append(len(encoding))
        head, tail = _find_pretoken_boundaries(
            encoding, offset, [(margin, overlap), (stride, len(text) - margin)]
        )
        heads.append(head)
        # Drop the last two boundaries: a pre-token's end can depend on the next one, and the last may be truncated.
        tails.append(tail[:-2])
    return {
        **{name: chunks[name] for name in ("row", "doc_id", "n_bytes", "offset")},
        "n_tokens": pa.array(counts, pa.int64()),
        "head": pa.array(heads, _BOUNDARIES_TYPE),
        "tail": pa.array(tails, _BOUNDARIES_TYPE),
    }


def _find_pretoken_boundaries(
    encoding: Encoding, offset: int, char_ranges: list[tuple[int, int]]
) -> Iterator[list[tuple[int, int]]]:
    """For each character range, yield (key, preceding token count) pairs for the pre-tokens that start in it.

    A key packs the document offset with the first token id, so equal keys identify the same boundary.
    """
    ids = encoding.ids

    def get_char_start(token_index: int) -> int:
        return encoding.token_to_chars(token_index)[0]

    for start, stop in char_ranges:
        token_start, token_stop = (
            bisect_left(range(len(ids)), position, key=get_char_start)
            for position in (start, stop)
        )
        yield [
            (
                (offset + get_char_start(token_index)) << 32 | ids[token_index],
                token_index,
            )
            for token_index in range(max(token_start, 1), token_stop)
            if encoding.token_to_word(token_index)
            != encoding.token_to_word(token_index - 1)
            and get_char_start(token_index)
            >= encoding.token_to_chars(token_index - 1)[1]
        ]
