import random

from ratelake.llm import queries, token_counts
from ratelake.llm.token_counts import count_tokens
from ratelake.llm.tokens import read_tokenizer
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, generate_text
from tests.llm.test_tokens import FRAGMENTS


def expected_counts(documents, tokenizer):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(brute_force.token_ids(tokenizer, text)),
        )
        for doc_id, text in documents
    ]


def test_document_lengths_match_reference_tokenizer(
    spark, sample_dir, sample_documents, byte_tokenizer
):
    expected = [
        (*row, row[2] > 1024)
        for row in expected_counts(sample_documents, byte_tokenizer)
    ]
    assert to_multiset(queries.document_lengths(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_documents(odd_docs, byte_tokenizer):
    assert to_multiset(count_tokens(odd_docs, byte_tokenizer)) == to_multiset(
        expected_counts(EDGE_CASE_DOCUMENTS, byte_tokenizer)
    )


def test_counts_are_independent_of_chunk_boundaries(table_of, any_tokenizer):
    fuzzed_documents = [
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=150))) for n in range(400)
    ]
    documents = fuzzed_documents + [
        (doc_id, text) for doc_id, text in EDGE_CASE_DOCUMENTS if len(text or "") < 5000
    ]
    counts = count_tokens(
        table_of(documents), any_tokenizer, chunk_chars=61, overlap=50
    )
    assert to_multiset(counts) == to_multiset(expected_counts(documents, any_tokenizer))


def test_only_chunks_without_shared_token_boundary_need_wider_overlap(
    table_of, byte_tokenizer
):
    docs = table_of(
        [
            (1, generate_text(1, 2000)),
            (2, generate_text(2, 100) + "x" * 900 + generate_text(3, 100)),
        ]
    )
    docs = docs.selectExpr("doc_id AS row", "doc_id", "0L AS n_bytes", "text")
    first_pass_counts = token_counts._count_chunked_tokens(
        docs, read_tokenizer(byte_tokenizer), stride=500, overlap=100
    )
    expected = {
        1: len(brute_force.token_ids(byte_tokenizer, generate_text(1, 2000))),
        2: None,
    }
    assert {row.doc_id: row.n_tokens for row in first_pass_counts.collect()} == expected


def test_empty_table(no_docs, byte_tokenizer):
    assert count_tokens(no_docs, byte_tokenizer).isEmpty()
