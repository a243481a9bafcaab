import random
import re

import numpy as np
import pytest

from ratelake.llm import near_duplicates, queries, queries_sql, superminhash
from ratelake.llm.arrays import lengths_to_offsets
from ratelake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from ratelake.llm.set_filters import build_parity_bitmap, surviving_pairs
from ratelake.llm.union_find import EDGE_SCHEMA, find_roots
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    apply_random_edits,
    generate_text,
)
from tests.test_plans import get_query_plan


def signature_without_early_stopping(elements, n_slots):
    signature = [2**64 - 1] * n_slots
    for element in elements:
        slots = list(range(n_slots))
        for rank in range(n_slots):
            (swap_index,), (hash_value,) = superminhash.draw_swaps_and_values(
                np.array([element]), rank, n_slots
            )
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(signature[slots[rank]], int(hash_value))
    return signature


def test_early_stopping_does_not_change_signature(monkeypatch):
    monkeypatch.setattr(superminhash, "_ELEMENTS_PER_STEP", 64)
    offsets = lengths_to_offsets([1, 0, 3, 150, 20])
    elements = np.random.default_rng(0).integers(0, 2**64, offsets[-1], np.uint64)
    expected = [
        signature_without_early_stopping(part, 16)
        for part in np.split(elements, offsets[1:-1])
    ]
    assert superminhash.compute_signatures(elements, offsets, 16).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(1).integers(0, 2**64, (2000, 80), np.uint64)
    signatures = [
        superminhash.compute_signatures(s.ravel(), lengths_to_offsets([60] * 2000), 128)
        for s in (unions[:, :60], unions[:, 20:])
    ]
    estimates = (signatures[0] == signatures[1]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.usefixtures("many_partitions")
def test_union_find_across_partitions(table_of):
    nodes = random.Random(0).sample(range(600), 600)
    edges = [
        *zip(nodes[:400], nodes[1:400]),
        *((1000, node) for node in nodes[400:590]),
        (nodes[595], nodes[596]),
        (7, 7),
    ]
    random.Random(1).shuffle(edges)
    components = brute_force.connected_components([*nodes, 1000], edges)
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert to_multiset(find_roots(table_of(edges, EDGE_SCHEMA))) == to_multiset(
        expected
    )


def test_groups_match_brute_force_and_sql(
    spark, sample_dir, sample_documents, sample_db
):
    expected = [
        (*row, row[0] == row[2])
        for row in brute_force.find_near_duplicates(sample_documents, 85)
    ]
    sql_rows = sample_db.execute(queries_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    assert (
        to_multiset(queries.near_duplicate_groups(spark, sample_dir))
        == to_multiset(expected)
        == to_multiset(sql_rows)
    )


def test_edge_case_documents(odd_docs):
    assert to_multiset(group_near_duplicates(odd_docs)) == to_multiset(
        brute_force.find_near_duplicates(EDGE_CASE_DOCUMENTS, 80)
    )
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    assert to_multiset(row[:2] for row in deduplicated.collect()) == to_multiset(
        set(EDGE_CASE_DOCUMENTS) - {(5, "ONE"), (None, generate_text(2, 80))}
    )


def test_no_false_negatives_near_similarity_threshold(table_of):
    texts = [
        apply_random_edits(generate_text(1, 200), n, 1 + n % 5) for n in range(120)
    ]
    texts += [apply_random_edits(texts[n], 1000 + n, 2) for n in range(0, 120, 3)]
    texts.append(generate_text(2, 200))
    for n in range(25):
        texts.append(apply_random_edits(texts[-1], 2000 + n, 3))
    # The 20- and 17-shingle pair is exactly at the threshold; both pairs with the 14-shingle set are below it.
    texts += [generate_text(3, 24), generate_text(3, 21), generate_text(3, 18)]
    documents = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    groups = group_near_duplicates(
        table_of(documents), SimilarityConfig(percent=85, tile_shingles=4000)
    )
    assert to_multiset(groups) == to_multiset(
        brute_force.find_near_duplicates(documents, 85)
    )


def test_large_groups_and_shared_boilerplate_skip_tiled_comparison(
    table_of, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "surviving_pairs", None)
    duplicates = [generate_text(1, 300)] * 500 + [
        apply_random_edits(generate_text(1, 300), n, 2) for n in range(1000)
    ]
    boilerplate = [
        f"{generate_text(2, 100)} {generate_text(100 + n, 40)}" for n in range(1000)
    ]
    groups = group_near_duplicates(table_of(list(enumerate(duplicates + boilerplate))))
    assert dict(groups.select("doc_id", "component_id").collect()) == {
        n: 0 if n < 1500 else n for n in range(2500)
    }


def generate_template_page(seed):
    """Generate a page by filling twelve template slots with one of eight phrases each, so no passage is unique."""
    rng = random.Random(seed)
    return " ".join(
        f"{generate_text(slot, 25)} {generate_text(100 * slot + 100 + rng.randrange(8), 2)}"
        for slot in range(12)
    )


@pytest.mark.parametrize("n_pages", [250, 1000])
def test_template_pages_shuffle_full_shingle_sets_only_for_likely_pairs(
    table_of, monkeypatch, n_pages
):
    def confirm_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm_pairs(pairs, *args)

    pair_counts = []
    original_confirm_pairs = near_duplicates._confirm_pairs
    monkeypatch.setattr(near_duplicates, "_confirm_pairs", confirm_pairs_spy)
    documents = [(n, generate_template_page(n)) for n in range(n_pages)]
    assert to_multiset(group_near_duplicates(table_of(documents))) == to_multiset(
        brute_force.find_near_duplicates(documents, 80)
    )
    assert 0 < sum(pair_counts) < 4 * n_pages


@pytest.mark.parametrize("may_defer", [True, False])
def test_single_cell_is_repartitioned_by_tile(table_of, may_defer):
    schema = "node long, root long, cell long, n_shingles long, n_left long, parity binary, bands binary"
    # Sets of 256 and 257 shingles have bitmaps of different lengths. The last node shares no LSH band.
    shingle_sets = [np.arange(256 + n % 2, dtype=np.uint64) * 7 for n in range(301)]
    members = [
        (n, n, 0, len(s), len(s), build_parity_bitmap(s), bytes([n // 300, 0]))
        for n, s in enumerate(shingle_sets)
    ]
    pairs = surviving_pairs(
        table_of(members, schema),
        SimilarityConfig(percent=99).holds,
        1 << 20,
        may_defer,
    )
    assert re.search(
        r"hashpartitioning\(cell#\w+, low#\w+, high#\w+, \d+\), REPARTITION_BY_COL",
        get_query_plan(pairs),
    )
    edges = pairs.select("node", "other").collect()
    assert brute_force.connected_components(range(301), edges)[0] == set(range(300))
    assert len(edges) < 10 * 300 if may_defer else len(edges) == 300 * 299 / 2


def test_empty_table(no_docs):
    assert group_near_duplicates(no_docs).isEmpty()
