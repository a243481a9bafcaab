from itertools import accumulate

import pyarrow.parquet as pq
import pytest

from ratelake.llm import queries
from ratelake.llm.token_files import (
    StorageLayout,
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, generate_text
from tests.test_plans import get_query_plan


def test_index_matches_reference_tokenizer(
    spark, sample_dir, sample_documents, byte_tokenizer
):
    encoded = [
        (doc_id, brute_force.token_ids(byte_tokenizer, text) + [0])
        for doc_id, text in sorted(sample_documents)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), brute_force.crc32(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert to_multiset(queries.token_file_index(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_documents_round_trip_as_contiguous_token_stream(
    spark, odd_docs, byte_tokenizer, tmp_path
):
    write_token_files(
        odd_docs, str(tmp_path), byte_tokenizer, 50256, metadata=["n_tokens", "a.b"]
    )
    rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        (doc_id, brute_force.token_ids(byte_tokenizer, text) + [50256])
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset((row.doc_id, row.token_ids) for row in rows) == to_multiset(
        expected
    )
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in rows] == list(
        accumulate((row.n_tokens for row in rows[:-1]), initial=0)
    )
    assert rows[0].metadata.asDict() == {"n_tokens": 7, "a.b": 10}

    stream = [token for row in rows for token in row.token_ids]
    for start, stop in [
        (0, 1),
        (700, 2500),
        (rows[3].start, rows[9].start),
        (len(stream) - 5, 10**9),
        (9, 9),
    ]:
        range_rows = (
            read_token_range(spark, str(tmp_path), start, stop)
            .orderBy("start")
            .collect()
        )
        assert [token for row in range_rows for token in row.token_ids] == stream[
            start:stop
        ]


@pytest.mark.parametrize(
    "encoding, name",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_parquet_files_use_requested_layout(
    spark, table_of, byte_tokenizer, tmp_path, encoding, name
):
    docs = table_of([(n, generate_text(n, 300)) for n in range(200)])
    layout = StorageLayout(
        encoding, row_group_bytes=32 << 10, page_bytes=4 << 10, page_rows=4
    )
    write_token_files(docs, str(tmp_path), byte_tokenizer, 0, layout=layout)
    footers = [
        pq.read_metadata(path)
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers)
    doc_id_stats = [row_group.column(0).statistics for row_group in row_groups]
    doc_id_bounds = [
        bound for stats in doc_id_stats for bound in (stats.min, stats.max)
    ]
    assert doc_id_bounds == sorted(doc_id_bounds)
    for row_group in row_groups:
        token_ids_column = row_group.column(row_group.num_columns - 1)
        assert name in token_ids_column.encodings
        assert (
            token_ids_column.has_offset_index and row_group.column(0).has_column_index
        )

    plan = get_query_plan(
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 7")
        .select("start", "n_tokens")
    )
    assert "EqualTo(doc_id,7)" in plan and "token_ids" not in plan


def test_empty_table(spark, no_docs, byte_tokenizer, tmp_path):
    write_token_files(no_docs, str(tmp_path), byte_tokenizer, 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_token_range(spark, str(tmp_path), 0, 5).isEmpty()
