"""Compare the Merkle manifest with an in-memory reference tree. The small tables here are synthetic."""

import hashlib
from collections import Counter
from dataclasses import replace
from itertools import batched, groupby

import pytest
from pyspark.sql.functions import lit

from ratelake.llm import merkle
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, to_multiset, with_conflicting_columns

ROWS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
LANGUAGES = [None, "", "en", "en", "en", "\uffff", "😀"]
EDGE_CASE_ROWS = [
    *((doc_id, None, "en", None, text) for doc_id, text in EDGE_CASE_DOCUMENTS),
    *((n * 7 % 101, "web", LANGUAGES[n % 7], n, f"Text {n}") for n in range(100)),
    (None, None, "alone", None, "X" * 3_000_000),
    (None, None, None, None, None),
]
EDITED_ROWS = [
    (*EDGE_CASE_ROWS[1][:4], "edited"),
    EDGE_CASE_ROWS[2],
    *EDGE_CASE_ROWS[2:-1],
    (5, "", "new", 0, ""),
]


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def hash_leaf(row):
    return digest(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def build_reference_tree(nodes, fan_out):
    """Return the root hash and each node's proof path as (left siblings, right siblings) per level."""
    paths, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = list(batched(nodes, fan_out))
        for path, (group_index, offset) in zip(
            paths, (divmod(position, fan_out) for position in positions)
        ):
            path.append(
                (groups[group_index][:offset], groups[group_index][offset + 1 :])
            )
        nodes, positions = [digest(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return nodes[0], paths


def reference_proofs(rows, fan_out=8):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is None,
            row[0] or 0,
            hash_leaf(row),
        )

    language_groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), key=lambda row: row[2])
    ]
    subtrees = [
        build_reference_tree(list(map(hash_leaf, group)), fan_out)
        for group in language_groups
    ]
    root, upper_paths = build_reference_tree(
        [subroot for subroot, _ in subtrees], fan_out
    )
    for group, (subroot, paths), upper_path in zip(
        language_groups, subtrees, upper_paths
    ):
        yield from (
            (row, subroot, root, path + upper_path) for row, path in zip(group, paths)
        )


def reference_audit(rows, get_new_text):
    for row, subroot, root, path in reference_proofs(rows):
        computed_hash = hash_leaf((*row[:4], get_new_text(row)))
        for left, right in path:
            computed_hash = digest(*left, computed_hash, *right)
        siblings = [sibling for left, right in path for sibling in left + right]
        yield row[0], hash_leaf(row), subroot, root, digest(
            *siblings
        ), computed_hash, computed_hash == root


@pytest.fixture(scope="module")
def odd_table(table_of):
    return with_conflicting_columns(table_of(EDGE_CASE_ROWS, ROWS_SCHEMA)).selectExpr(
        "*", "0 AS tree", "'forged' AS new_text"
    )


@pytest.fixture(scope="module")
def tall_manifest(odd_table):
    """Build a manifest with small blocks, so the language subtrees and the top-level tree span multiple tiers."""
    return merkle.build_manifest(odd_table, merkle.TreeShape(fan_out=2, block_levels=2))


@pytest.mark.parametrize(
    "rows",
    [EDGE_CASE_ROWS, EDGE_CASE_ROWS[3:4], [], None],
    ids=["odd", "lone", "empty", "sample"],
)
def test_audit_matches_reference_tree(table_of, sample_rows, rows):
    rows = sample_rows("documents", *merkle.LEAF_COLUMNS) if rows is None else rows
    docs = table_of(rows, ROWS_SCHEMA)
    updates = merkle.compute_leaf_updates(
        docs.filter("doc_id % 2 = 0").withColumn("new_text", lit(""))
    )
    expected = (
        reference_audit(
            rows, lambda row: row[4] if row[0] is None or row[0] % 2 else ""
        )
        if rows
        else []
    )
    assert to_multiset(merkle.build_manifest(docs).audit(updates)) == to_multiset(
        expected
    )


def test_find_differences_detects_missing_tampered_and_duplicated_rows(
    table_of, odd_table, tall_manifest
):
    proofs = tall_manifest.proofs()
    root = next(reference_proofs(EDGE_CASE_ROWS, fan_out=2))[2]
    assert merkle.find_differences(odd_table, proofs, root).isEmpty()
    missing, original, duplicated = EDGE_CASE_ROWS[:3]
    tampered = (*original[:4], "forged")
    replica = table_of([tampered, duplicated, *EDGE_CASE_ROWS[2:]], ROWS_SCHEMA)
    differences = merkle.find_differences(
        replica, proofs.replace(hash_leaf(original), hash_leaf(tampered), "leaf"), root
    )
    assert to_multiset(differences) == to_multiset(
        (row[0], hash_leaf(row), *counts)
        for row, *counts in [(missing, 0, 1), (tampered, 1, 0), (duplicated, 2, 1)]
    )


def test_proofs_are_independent_of_block_layout(tall_manifest):
    proofs = tall_manifest.proofs().select("doc_id", "leaf", "subroot", "root", "path")
    assert len(tall_manifest.tiers) >= 5
    assert to_multiset(proofs) == to_multiset(
        (row[0], hash_leaf(row), *rest)
        for row, *rest in reference_proofs(EDGE_CASE_ROWS, fan_out=2)
    )


def test_version_copies_one_path_and_shares_other_nodes(odd_table, tall_manifest):
    def collect_leaves(node, nodes):
        return (
            [leaf for child in nodes[node] for leaf in collect_leaves(child, nodes)]
            if node in nodes
            else [node]
        )

    proofs = list(reference_proofs(EDGE_CASE_ROWS, fan_out=2))
    shared_nodes = dict(tall_manifest.nodes().collect())
    original_leaves = [hash_leaf(row) for row, *_ in proofs]
    assert collect_leaves(proofs[0][2], shared_nodes) == original_leaves
    versions = tall_manifest.versions(merkle.compute_leaf_updates(odd_table)).collect()
    changed_positions = []
    for version in versions:
        leaves = collect_leaves(version.new_root, shared_nodes | dict(version.copies))
        (position,) = (
            i
            for i, pair in enumerate(zip(leaves, original_leaves, strict=True))
            if pair[0] != pair[1]
        )
        row, _, _, path = proofs[position]
        assert leaves[position] == hash_leaf((*row[:4], "forged")) and len(
            version.copies
        ) == len(path)
        assert all(node.digest == digest(*node.children) for node in version.copies)
        changed_positions.append(position)
    assert sorted(changed_positions) == list(range(len(EDGE_CASE_ROWS)))


def test_saved_manifest_updates_match_rebuild_and_write_only_changed_paths(
    spark, table_of, tmp_path
):
    def expected_proofs(rows):
        return to_multiset(
            (row[0], hash_leaf(row), *rest)
            for row, *rest in reference_proofs(rows, fan_out=2)
        )

    def redact(rows, ids):
        edited_docs = table_of(
            [row for row in rows if row[0] in ids], ROWS_SCHEMA
        ).withColumn("new_text", lit("redacted"))
        return [
            (*row[:4], "redacted") if row[0] in ids else row for row in rows
        ], merkle.compute_leaf_updates(edited_docs)

    rows = [(n, "web", LANGUAGES[n % 7], n, f"Text {n}") for n in range(35)]
    merkle.build_manifest(
        table_of(rows, ROWS_SCHEMA), merkle.TreeShape(fan_out=2, block_levels=2)
    ).save(str(tmp_path))
    manifest_v1 = merkle.load_manifest(spark, str(tmp_path))
    rows_v2, updates = redact(rows, {3})
    manifest_v2 = manifest_v1.updated(updates)
    rows_v3, updates = redact(rows_v2, {0, 2, 3, 4, 34})
    manifest_v3 = manifest_v2.updated(updates.union(updates))
    for old_tier, new_tier in zip(manifest_v1.tiers, manifest_v2.tiers, strict=True):
        assert (
            spark.read.parquet(
                *set(new_tier.inputFiles()) - set(old_tier.inputFiles())
            ).count()
            == 1
        )
    assert manifest_v2.root() == next(reference_proofs(rows_v2, fan_out=2))[2]
    assert to_multiset(manifest_v3.proofs().drop("place")) == expected_proofs(rows_v3)
    assert to_multiset(manifest_v1.proofs().drop("place")) == expected_proofs(rows)


@pytest.mark.parametrize("rows", [EDITED_ROWS, []], ids=["odd", "empty"])
def test_changes_since_reports_changed_rows(table_of, rows):
    before, after = (
        Counter((row[0], hash_leaf(row)) for row in snapshot)
        for snapshot in (EDGE_CASE_ROWS, rows)
    )
    old_manifest, new_manifest = (
        merkle.build_manifest(table_of(snapshot, ROWS_SCHEMA), merkle.TreeShape(4, 2))
        for snapshot in (EDGE_CASE_ROWS, rows)
    )
    expected = [
        (*key, before[key], after[key])
        for key in before | after
        if before[key] != after[key]
    ]
    assert to_multiset(new_manifest.changes_since(old_manifest)) == to_multiset(
        expected
    )


def test_changes_since_expands_only_changed_blocks(table_of):
    rows = [(n, "web", None, n, f"Text {n}") for n in range(200)]
    shape = merkle.TreeShape(4, 2)
    old_manifest = merkle.build_manifest(table_of(rows, ROWS_SCHEMA), shape)
    new_manifest = old_manifest.updated(
        table_of([(hash_leaf(rows[70]), "new")], "leaf string, new_leaf string")
    )
    assert to_multiset(new_manifest.changes_since(old_manifest)) == to_multiset(
        [(70, hash_leaf(rows[70]), 1, 0), (70, "new", 0, 1)]
    )
    assert (
        merkle._find_differing_leaves(
            new_manifest.tiers[0], old_manifest.tiers[0], shape
        ).count()
        == shape.block_size
    )
    with pytest.raises(ValueError, match="shares no blocks"):
        replace(new_manifest, shape=merkle.TreeShape()).changes_since(old_manifest)


def test_update_ignores_unknown_leaves_and_rejects_conflicting_replacements(table_of):
    manifest = merkle.build_manifest(table_of(EDGE_CASE_ROWS[3:4], ROWS_SCHEMA))
    updates_schema = "leaf string, new_leaf string"
    leaf = hash_leaf(EDGE_CASE_ROWS[3])
    assert (
        manifest.updated(
            table_of([("unknown", "a"), (None, "b"), (leaf, None)], updates_schema)
        ).root()
        == leaf
    )
    with pytest.raises(ValueError, match="several replacements"):
        manifest.updated(table_of([(leaf, "a"), (leaf, "b")], updates_schema))


def test_empty_manifest_round_trips_and_has_no_root(spark, table_of, tmp_path):
    merkle.build_manifest(table_of([], ROWS_SCHEMA)).save(str(tmp_path))
    loaded = merkle.load_manifest(spark, str(tmp_path))
    assert loaded.root() is None and loaded.proofs().isEmpty()
