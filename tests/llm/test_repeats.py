import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelake.llm import queries, repeats, suffix_sort
from ratelake.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, generate_text


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 20])).map(
        b"".join
    ),
    st.integers(8, 70),
)
def test_sorts_suffixes_to_requested_depth(data, depth):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_sort, "_SUFFIXES_PER_WAVE", 5)
        suffix_array = suffix_sort.sort_suffixes(data, depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


def test_report_matches_brute_force(spark, sample_dir, sample_documents):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.find_repeated_spans(
            sample_documents
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_edge_case_documents(odd_docs):
    assert to_multiset(find_duplicate_spans(odd_docs, block_bytes=100)) == to_multiset(
        brute_force.find_repeated_spans(EDGE_CASE_DOCUMENTS)
    )


def test_ignores_spans_below_min_length_or_crossing_document_boundaries(table_of):
    text = generate_text(1, 400).encode("ascii", "ignore").decode()
    documents = [
        (1, f"<{text[:200]}>"),
        (2, f"[{text[:200]}]"),
        (3, f"<{text[300:499]}>"),
        (4, f"[{text[300:499]}]"),
    ]
    documents += [(5, text[600:750]), (6, text[750:900]), (7, text[600:900])]
    spans = {
        row.doc_id: row.spans
        for row in find_duplicate_spans(table_of(documents))
        .filter("size(spans) > 0")
        .collect()
    }
    assert spans == {1: [(1, 201)], 2: [(1, 201)]}


@pytest.mark.parametrize("width, shard_bytes", [(12, 1 << 20), (21, 600), (50, 1)])
def test_dense_duplicates_match_brute_force_regardless_of_shard_size(
    table_of, width, shard_bytes
):
    rng = random.Random(width)
    fragments = [
        "".join(rng.choices("abc", k=rng.randint(1, width // 2))) for _ in range(12)
    ]
    documents = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 40)))) for n in range(150)
    ]
    actual = find_duplicate_spans(
        table_of(documents), width, block_bytes=3000, shard_bytes=shard_bytes
    )
    assert to_multiset(actual) == to_multiset(
        brute_force.find_repeated_spans(documents, width)
    )


def test_boilerplate_in_varying_contexts_is_split_into_small_shards(
    table_of, monkeypatch
):
    def unique_in_shard_with_size_check(shard, width):
        assert shard["snippet"].nbytes < 30_000
        return original_unique_in_shard(shard, width)

    original_unique_in_shard = repeats._unique_in_shard
    monkeypatch.setattr(repeats, "_unique_in_shard", unique_in_shard_with_size_check)
    documents = [
        (
            n,
            f"{generate_text(n + 1, 30)} {generate_text(0, 35)} {generate_text(n + 1000, 30)}",
        )
        for n in range(400)
    ]
    assert to_multiset(
        find_duplicate_spans(table_of(documents), shard_bytes=5000)
    ) == to_multiset(brute_force.find_repeated_spans(documents))


def test_span_removal_respects_utf8_boundaries_and_preserves_other_columns(
    table_of, odd_docs
):
    passage = generate_text(9, 60)
    # The two accented letters share their first UTF-8 byte, so the duplicate span ends mid-character.
    docs = table_of(
        [
            (1, f"A{passage}é one"),
            (2, f"B{passage}è two"),
            (3, passage),
            (4, None),
            (5, ""),
        ]
    )
    assert to_multiset(remove_duplicate_spans(docs)) == to_multiset(
        [(1, "A one"), (2, "B two"), (4, None), (5, "")]
    )
    deduplicated = remove_duplicate_spans(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert {row[2:] for row in deduplicated.collect()} == {odd_docs.first()[2:]}


def test_empty_table(no_docs):
    assert find_duplicate_spans(no_docs).isEmpty()
