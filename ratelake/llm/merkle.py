"""Tamper-evident corpus manifest backed by a persistent Merkle tree.

Each row is a leaf. The leaves of each language are sorted by id and hashed in groups, level by level, until one node
remains: the language's *subroot*. The subroots are sorted by language and hashed the same way to produce the *root*.

Nodes are immutable and content-addressed. Replacing a leaf creates a new *version* by path copying (Driscoll et
al., 1989): only the leaf's ancestors are copied, and the copies reference the unchanged nodes of the original.

The tree is stored in aligned *blocks*, each a row holding a small subtree. The block roots of one tier are the
inputs to the next, so no task has to collect an entire language or tree level.
"""

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    octet_length,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from ratelake.functions.evaluation import evaluate_once
from ratelake.llm.corpus import pick, materialize, alias_passthrough_columns
from ratelake.llm.ordering import with_positions
from ratelake.storage import create_text, read_text

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_MANIFEST_FILENAME = "manifest.json"
_PATH_SCHEMA = "array<struct<before:array<string>,after:array<string>>>"
_NODES_SCHEMA = "array<struct<digest:string,children:array<string>>>"


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: up to ``fan_out`` children per node and ``block_levels`` levels per block.

    ``block_levels`` only affects storage, not the digests.
    """

    fan_out: int = 8
    block_levels: int = 3

    def __post_init__(self):
        if self.fan_out < 2 or self.block_levels < 1:
            raise ValueError(
                "a node needs room for two children, and a block for one level"
            )

    @property
    def block_size(self) -> int:
        return self.fan_out**self.block_levels


@dataclass(frozen=True)
class Manifest:
    """A Merkle tree stored as ``tiers`` of blocks, ordered from the leaves up.

    The first ``n_lower`` tiers produce the subroots, and the remaining tiers produce the root. ``blocks`` holds the
    leaf blocks, each with its proof path to the root in the ``above`` column.
    """

    shape: TreeShape
    tiers: list[DataFrame]
    n_lower: int
    blocks: DataFrame

    def root(self) -> str | None:
        """Return the root digest, or None if the tree is empty."""
        root_node = _blocks_to_parent_nodes(self.tiers[-1], self.shape).first()
        return root_node.digest if root_node else None

    def save(self, path: str) -> None:
        """Write the tree to a new directory. Metadata is written last, so a partial write cannot be loaded."""
        for tier_index, tier in enumerate(self.tiers):
            tier.write.parquet(f"{path}/tier-{tier_index}", compression="zstd")
        metadata = {
            "shape": asdict(self.shape),
            "n_tiers": len(self.tiers),
            "n_lower": self.n_lower,
        }
        create_text(
            self.blocks.sparkSession,
            f"{path}/{_MANIFEST_FILENAME}",
            json.dumps({"root": self.root(), **metadata}),
        )

    def proofs(self) -> DataFrame:
        """Return each row's inclusion proof: ``doc_id``, ``place``, ``leaf``, ``subroot``, ``root`` and ``path``.

        ``place`` is the leaf's unique location in the tree. ``path`` lists the siblings ``before`` and ``after`` the
        leaf and each of its ancestors, from the bottom up.
        """
        leaves = _with_paths(self.blocks, self.shape).withColumnsRenamed(
            {"member": "doc_id", "digest": "leaf"}
        )
        return leaves.select(
            "doc_id", _location_struct(), "leaf", "subroot", "root", "path"
        )

    def nodes(self) -> DataFrame:
        """Return the ``digest`` and ``children`` of every internal node of the original tree."""
        child_groups = array(
            *[
                _runs(_level_column(level), self.shape)
                for level in range(self.shape.block_levels)
            ]
        )
        nodes = inline(
            transform(flatten(F.slice(child_groups, 1, col("n_levels"))), _build_node)
        )
        return reduce(DataFrame.union, [tier.select(nodes) for tier in self.tiers])

    def versions(self, changes: DataFrame) -> DataFrame:
        """Create one tree version per occurrence of a ``leaf`` in ``changes``, replacing it with its ``new_leaf``.

        Returns ``doc_id``, ``place``, ``new_leaf``, the ``copies`` of its ancestors from the bottom up, and
        ``new_root``. All other nodes are shared with the original, so versions are isolated from each other.
        Ancestors are copied within the leaf's block first, then along the path from that block to the root.
        """
        changes = materialize(
            changes.select("leaf", "new_leaf").distinct(), "changed-leaves"
        )
        block_updates = (
            _explode_leaves(self.blocks)
            .join(changes.hint("merge"), "leaf")
            .join(self.blocks.hint("merge"), "key")
            .withColumn("path", evaluate_once(_path_in_block(self.shape)))
            .withColumn("lower", _copy_path(col("new_leaf"), col("path")))
        )
        upper_copies = _copy_path(
            _top_digest(col("lower"), col("new_leaf")), col("above")
        )
        return block_updates.withColumn("copies", concat("lower", upper_copies)).select(
            col("member").alias("doc_id"),
            _location_struct(),
            "new_leaf",
            "copies",
            _top_digest(col("copies"), col("new_leaf")).alias("new_root"),
        )

    def updated(self, changes: DataFrame) -> "Manifest":
        """Return a new, updatable manifest with all ``changes`` applied, leaving this one unchanged.

        Only blocks on the path from a changed leaf to the root are rehashed and rewritten; the rest are shared. Every
        occurrence of a changed leaf is replaced, and leaves not in the tree are ignored. Raises ValueError if a leaf
        has conflicting replacements.
        """
        changes = materialize(
            changes.select("leaf", "new_leaf").dropna().distinct(), "changed-leaves"
        )
        if conflict := changes.groupBy("leaf").count().filter("count > 1").first():
            raise ValueError(f"the leaf {conflict.leaf} has several replacements")
        updates = _explode_leaves(self.tiers[0]).join(
            changes.toDF("leaf", "digest").hint("merge"), "leaf"
        )
        updated_blocks = [_copy_blocks(self.tiers[0], updates, self.shape)]
        for tier in self.tiers[1:]:
            slots = _explode_members(tier).select("key", "slot", "member")
            updates = slots.join(
                _blocks_to_parent_nodes(updated_blocks[-1], self.shape).hint("merge"),
                "member",
            )
            updated_blocks.append(_copy_blocks(tier, updates, self.shape))
        tiers = [
            tier.join(new, "key", "left_anti").unionByName(new)
            for tier, new in zip(self.tiers, updated_blocks)
        ]
        return Manifest(
            self.shape,
            tiers,
            self.n_lower,
            _leaf_blocks(tiers, self.n_lower, self.shape),
        )

    def changes_since(self, previous: "Manifest") -> DataFrame:
        """Return each ``doc_id`` and ``leaf`` whose count differs from ``previous``, with ``n_before`` and ``n_after``.

        An updated document produces two rows, and an inserted or deleted one produces one. No text is read, and blocks
        with the same root digest in both trees are skipped. Inserting or deleting a row shifts the later rows of its
        language into other blocks, which slows the diff but does not affect the result.
        """
        if self.shape != previous.shape:
            raise ValueError(
                f"a tree of {self.shape} shares no blocks with one of {previous.shape}"
            )
        before = _find_differing_leaves(
            previous.tiers[0], self.tiers[0], self.shape
        ).withColumn("is_later", lit(False))
        after = _find_differing_leaves(
            self.tiers[0], previous.tiers[0], self.shape
        ).withColumn("is_later", lit(True))
        counts = [
            count_if(~col("is_later")).alias("n_before"),
            count_if("is_later").alias("n_after"),
        ]
        return (
            before.union(after)
            .groupBy("doc_id", "leaf")
            .agg(*counts)
            .filter("n_before <> n_after")
        )

    def audit(self, changes: DataFrame) -> DataFrame:
        """Verify each row against the root digest.

        Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.
        For a row in ``changes``, ``folded_root`` is the root of its new version. For other rows it is recomputed from
        the leaf and proof path. A row is verified if ``folded_root`` equals ``root``.
        """
        path = col("path")
        digests = {
            "proof_sha256": proof_digest(path),
            "folded_root": compute_root_from_proof(col("leaf"), path),
        }
        versions = self.versions(changes).select("place", "new_root")
        audited = (
            self.proofs()
            .withColumns(digests)
            .drop("path")
            .join(versions.hint("merge"), "place", "left")
        )
        audited = audited.withColumn(
            "folded_root", coalesce("new_root", "folded_root")
        ).drop("place", "new_root")
        return audited.withColumn("verified", col("folded_root") == col("root"))


def build_manifest(docs: DataFrame, shape: TreeShape = TreeShape()) -> Manifest:
    """Build a Merkle tree over the ``LEAF_COLUMNS`` of all rows, ignoring other columns.

    Null and empty text hash differently. Very long texts are hashed whole, in the task that reads them. Rows with a
    null language form the first subtree. Null ids sort last, ties on id are broken by leaf digest, and duplicate rows
    produce duplicate leaves. A single leaf is its own subroot, and an empty table produces no nodes.
    """
    aliased_docs = alias_passthrough_columns(docs, LEAF_COLUMNS)
    language_key = struct(col("lang").cast("string").alias("lang")).alias("tree")
    leaves = materialize(
        aliased_docs.select(
            language_key, col("doc_id").alias("member"), leaf_digest().alias("digest")
        ),
        "leaves",
    )
    lower_tiers = _build_tiers(
        with_positions(leaves, "tree", [asc_nulls_last("member"), "digest"]), shape
    )
    subroots = _blocks_to_parent_nodes(lower_tiers[-1], shape).select(
        lit(True).alias("tree"), "member", "digest"
    )
    tiers = lower_tiers + _build_tiers(
        with_positions(subroots, "tree", ["member"]), shape
    )
    return Manifest(
        shape,
        tiers,
        len(lower_tiers),
        materialize(_leaf_blocks(tiers, len(lower_tiers), shape), "leaf-blocks"),
    )


def load_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by :meth:`Manifest.save`.

    Anyone with write access to ``path`` can forge the manifest, so also store its root digest elsewhere.
    """
    metadata = json.loads(read_text(spark, f"{path}/{_MANIFEST_FILENAME}"))
    shape = TreeShape(**metadata["shape"])
    n_lower = metadata["n_lower"]
    tiers = [
        spark.read.parquet(f"{path}/tier-{tier_index}")
        for tier_index in range(metadata["n_tiers"])
    ]
    return Manifest(shape, tiers, n_lower, _leaf_blocks(tiers, n_lower, shape))


def leaf_digest(**overrides: Column) -> Column:
    """Hash a row, with optional column ``overrides``. Values are length-prefixed to keep boundaries unambiguous."""
    values = [overrides.get(name, col(name)).cast("string") for name in LEAF_COLUMNS]
    length_prefixed = [
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    ]
    return sha2(concat(*[coalesce(value, lit("-")) for value in length_prefixed]), 256)


def compute_leaf_updates(edited_docs: DataFrame) -> DataFrame:
    """Compute ``leaf`` and ``new_leaf`` for documents that have an additional ``new_text`` column."""
    aliased_docs = alias_passthrough_columns(edited_docs, (*LEAF_COLUMNS, "new_text"))
    return aliased_docs.select(
        leaf_digest().alias("leaf"), leaf_digest(text=col("new_text")).alias("new_leaf")
    )


def find_differences(docs: DataFrame, proofs: DataFrame, root: str) -> DataFrame:
    """Reconcile a copy of a corpus against stored :meth:`Manifest.proofs` and a trusted ``root``.

    Returns each ``doc_id`` and ``leaf`` where ``n_found`` in the copy differs from ``n_proven``. A modified document
    produces two rows, and an added or missing one produces one. Proofs that do not resolve to the root are ignored.
    A missing document is not detected if its proof is also missing.
    """
    verified_leaves = proofs.filter(
        compute_root_from_proof(col("leaf"), col("path")) == root
    ).select("doc_id", "leaf", lit(False))
    aliased_docs = alias_passthrough_columns(docs, LEAF_COLUMNS)
    actual_leaves = aliased_docs.select(
        "doc_id", leaf_digest().alias("leaf"), lit(True).alias("found")
    )
    counts = [
        count_if("found").alias("n_found"),
        count_if(~col("found")).alias("n_proven"),
    ]
    return (
        actual_leaves.union(verified_leaves)
        .groupBy("doc_id", "leaf")
        .agg(*counts)
        .filter("n_found <> n_proven")
    )


def compute_root_from_proof(leaf: Column, path: Column) -> Column:
    """Recompute the root from a leaf and its proof path. Only the original leaf reproduces the manifest's root."""
    return aggregate(
        path,
        leaf,
        lambda acc, siblings: _combine_digests(_insert_between_siblings(acc, siblings)),
    )


def proof_digest(path: Column) -> Column:
    """Hash all siblings on a proof path into one digest, level by level and left to right."""
    return _combine_digests(
        flatten(
            transform(
                path, lambda siblings: concat(siblings["before"], siblings["after"])
            )
        )
    )


def _combine_digests(digests: Column) -> Column:
    return sha2(concat_ws("", digests), 256)


def _build_node(children: Column) -> Column:
    return struct(
        _combine_digests(children).alias("digest"), children.alias("children")
    )


def _insert_between_siblings(digest: Column, siblings: Column) -> Column:
    return concat(siblings["before"], array(digest), siblings["after"])


def _top_digest(ancestors: Column, default_digest: Column) -> Column:
    return coalesce(try_element_at(ancestors, lit(-1))["digest"], default_digest)


def _copy_path(start_digest: Column, path: Column) -> Column:
    """Rebuild the ancestors along a proof path, each from its updated child and that child's original siblings."""

    def append_parent(ancestors: Column, siblings: Column) -> Column:
        return concat(
            ancestors,
            array(
                _build_node(
                    _insert_between_siblings(
                        _top_digest(ancestors, start_digest), siblings
                    )
                )
            ),
        )

    return aggregate(path, array().cast(_NODES_SCHEMA), append_parent)


def _level_column(level: int) -> Column:
    return col(f"level_{level}")


def _location_struct() -> Column:
    return struct("key", "slot").alias("place")


def _runs(digests: Column, shape: TreeShape) -> Column:
    starts = sequence(lit(1), size(digests), lit(shape.fan_out))
    return transform(starts, lambda start: F.slice(digests, start, shape.fan_out))


def _build_tiers(nodes: DataFrame, shape: TreeShape) -> list[DataFrame]:
    """Build tiers bottom-up from the positioned ``nodes`` until each ``tree`` is reduced to a single block."""
    max_group_size = nodes.select(F.max("group_size")).first()[0] or 0
    tiers = [_build_blocks(nodes, shape)]
    while shape.block_size ** len(tiers) < max_group_size:
        tiers.append(_build_blocks(_blocks_to_parent_nodes(tiers[-1], shape), shape))
    return tiers


def _build_blocks(nodes: DataFrame, shape: TreeShape) -> DataFrame:
    """Group nodes into blocks with a ``key``, ``members`` and the digests of each level.

    Levels above ``n_levels`` repeat the tree's root digest.
    """
    block_key = struct(
        "tree", expr(f"position div {shape.block_size}").alias("block")
    ).alias("key")
    sorted_nodes = sort_array(
        collect_list(struct("position", "member", "digest"))
    ).alias("nodes")
    n_levels = sum(
        (col("group_size") > shape.fan_out**level).cast("int")
        for level in range(shape.block_levels)
    )
    base_cols = {
        "n_levels": n_levels,
        "members": col("nodes.member"),
        "level_0": col("nodes.digest"),
    }
    return _hash_block_levels(
        nodes.groupBy(block_key, "group_size")
        .agg(sorted_nodes)
        .withColumns(base_cols)
        .drop("nodes"),
        shape,
    )


def _copy_blocks(tier: DataFrame, updates: DataFrame, shape: TreeShape) -> DataFrame:
    """Return rehashed copies of the blocks in which ``updates`` assigns a new ``digest`` to a ``slot``."""
    block_updates = updates.groupBy("key").agg(
        map_from_entries(collect_list(struct("slot", "digest"))).alias("edits")
    )
    base_digests = transform(
        _level_column(0),
        lambda digest, slot: coalesce(try_element_at("edits", slot), digest),
    )
    return _hash_block_levels(
        tier.join(block_updates.hint("merge"), "key")
        .withColumn("level_0", base_digests)
        .drop("edits"),
        shape,
    )


def _hash_block_levels(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    for level in range(shape.block_levels):
        parents = when(
            col("n_levels") > level,
            transform(_runs(_level_column(level), shape), _combine_digests),
        )
        blocks = blocks.withColumn(
            f"level_{level + 1}", parents.otherwise(_level_column(level))
        )
    return materialize(blocks, "tree-blocks")


def _blocks_to_parent_nodes(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    """Convert each block to a positioned node of the next tier."""
    return blocks.select(
        "key.tree",
        col("key.block").alias("position"),
        expr(f"(group_size - 1) div {shape.block_size} + 1").alias("group_size"),
        col("key").alias("member"),
        _level_column(shape.block_levels)[0].alias("digest"),
    )


def _explode_members(blocks: DataFrame) -> DataFrame:
    slots = blocks.select("*", posexplode("members").alias("slot", "member"))
    return slots.withColumn("digest", get(_level_column(0), "slot"))


def _explode_leaves(blocks: DataFrame) -> DataFrame:
    return _explode_members(blocks).select(
        "key", "slot", "member", col("digest").alias("leaf")
    )


def _find_differing_leaves(
    blocks: DataFrame, other_blocks: DataFrame, shape: TreeShape
) -> DataFrame:
    """Return ``doc_id`` and ``leaf`` for rows in leaf ``blocks`` that are missing or different in ``other_blocks``."""
    unmatched = _blocks_to_parent_nodes(blocks, shape).join(
        _blocks_to_parent_nodes(other_blocks, shape).hint("merge"),
        ["member", "digest"],
        "left_anti",
    )
    block_keys = materialize(
        unmatched.select(col("member").alias("key")), "unshared-blocks"
    )
    return _explode_leaves(pick(blocks, block_keys, "key")).select(
        col("member").alias("doc_id"), "leaf"
    )


def _path_in_block(shape: TreeShape) -> Column:
    proof_steps = []
    for level in range(shape.block_levels):
        index = expr(f"int(slot div {shape.fan_out**level})")
        n_before = index % shape.fan_out
        before = F.slice(_level_column(level), index - n_before + 1, n_before)
        after = F.slice(_level_column(level), index + 2, shape.fan_out - 1 - n_before)
        proof_steps.append(struct(before.alias("before"), after.alias("after")))
    return F.slice(array(*proof_steps), 1, col("n_levels"))


def _with_paths(blocks: DataFrame, shape: TreeShape) -> DataFrame:
    return _explode_members(blocks).withColumn(
        "path", concat(_path_in_block(shape), "above")
    )


def _leaf_blocks(tiers: list[DataFrame], n_lower: int, shape: TreeShape) -> DataFrame:
    """Return the leaf tier with each block's ``subroot``, ``root`` and proof path to the root (``above``)."""
    block_root = _level_column(shape.block_levels)[0]
    blocks = tiers[-1].withColumns(
        {"above": array().cast(_PATH_SCHEMA), "root": block_root}
    )
    blocks = _propagate_paths(
        blocks, tiers[n_lower - 1 : -1], shape, "root"
    ).withColumn("subroot", block_root)
    return _propagate_paths(blocks, tiers[: n_lower - 1], shape, "root", "subroot")


def _propagate_paths(
    blocks: DataFrame, tiers: list[DataFrame], shape: TreeShape, *inherited_cols: str
) -> DataFrame:
    """Propagate proof paths down through ``tiers``, listed bottom-up. Each join matches one block to one slot."""
    for tier in reversed(tiers):
        slots = (
            _with_paths(blocks, shape)
            .select("member", "path", *inherited_cols)
            .toDF("key", "above", *inherited_cols)
        )
        blocks = tier.join(slots.hint("merge"), "key")
    return blocks
