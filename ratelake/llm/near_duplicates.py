"""Near-duplicate detection using SuperMinHash LSH, exact Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that share an LSH band form a
*bucket*. A skewed bucket may hold a third of the corpus, so buckets are resolved without enumerating all their pairs
or dropping any:

1. Each node is compared with one *hub*, the most central node in its buckets. This resolves a typical duplicate
   cluster with one comparison per member.
2. Only buckets that still span multiple connected components are processed further. Their nodes are paired using the
   exact filters in :mod:`ratelake.llm.set_filters`, which operate on rows much smaller than the full shingle sets.
3. Full sets are fetched only for pairs that pass the filters. If there are many, each node's top candidates are
   verified first, and only pairs that remain in different components are compared exhaustively.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    monotonically_increasing_id,
    size,
    struct,
)

from ratelake.llm.arrays import to_list_array, lengths_to_offsets, run_start_mask
from ratelake.llm.corpus import (
    document_key,
    select_id_and_text,
    pick,
    split_by_bloom_filter,
    materialize,
    settled,
    restore_column_names,
    alias_passthrough_columns,
)
from ratelake.llm.set_filters import (
    select_top_candidates,
    build_parity_bitmap,
    build_prefix_index,
    surviving_pairs,
)
from ratelake.llm.superminhash import (
    compute_band_keys,
    choose_band_width,
    compute_signatures,
)
from ratelake.llm.tasks import map_text_slices
from ratelake.llm.union_find import find_roots
from ratelake.llm.words import WHITE_SPACE, get_bytes_except, build_ngrams, split_words

# While the top candidates' match rate exceeds this, components merge fast enough for another pass to save comparisons.
_EXTRA_PASS_THRESHOLD = 0.1


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Documents match if their shingle sets' Jaccard similarity is at least ``percent``.

    A shingle set holds the distinct n-grams of ``shingle_words`` words, or the whole word sequence if it is shorter.
    Words are split on ASCII whitespace, with A to Z lowercased. LSH bands are sized so that the false negative
    probability at the threshold is at most ``max_miss``. ``tile_shingles`` limits task memory and does not affect
    the result.
    """

    percent: int = 80
    shingle_words: int = 5
    n_slots: int = 192
    max_miss: float = 1e-6
    tile_shingles: int = 1 << 20

    def __post_init__(self):
        self.band_slots()

    def band_slots(self) -> int:
        return choose_band_width(self.percent / 100, self.n_slots, self.max_miss)

    def holds(self, n_shared, n_left, n_right):
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)


@settled
def group_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text that is null or has no words produces no shingles and matches nothing. Rows with null or duplicate ids are
    grouped by their own text; ``component_id`` is null only if every id in the component is null. Very long texts are
    compared whole, with the shingle set taking eight bytes per word in a single row.
    """
    grouped = _with_canonical_keys(docs, similarity)
    return grouped.select(
        "key.doc_id", "n_shingles", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group, unchanged. Rows with the same id and text are deduplicated."""
    duplicate_keys = _find_duplicate_keys(docs, similarity)
    candidate_docs, unique_docs = split_by_bloom_filter(
        alias_passthrough_columns(docs).withColumn("key", document_key()),
        duplicate_keys,
        "key",
    )
    deduplicated_docs = candidate_docs.join(
        duplicate_keys.filter("NOT stays").hint("merge"), "key", "left_anti"
    ).dropDuplicates(["key"])
    return restore_column_names(docs, unique_docs.unionByName(deduplicated_docs))


@settled
def _find_duplicate_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the keys with at least one row to drop. ``stays`` indicates whether one row is retained."""
    key_counts = (
        _with_canonical_keys(docs, similarity)
        .groupBy("key", (col("key") == col("keeper")).alias("stays"))
        .count()
    )
    return key_counts.filter("NOT stays OR count > 1")


def _with_canonical_keys(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and canonical key (``keeper``), the smallest key in its component."""
    texts = select_id_and_text(docs).select(document_key().alias("key"), "text")
    schema = f"key {texts.schema['key'].dataType.simpleString()}, n_shingles long, digest binary, buckets array<long>"
    sketches = materialize(
        map_text_slices(texts, partial(_compute_signatures, similarity), schema),
        "sketches",
    )
    digest_groups = sketches.filter("n_shingles > 0").groupBy("digest")
    nodes = digest_groups.agg(
        F.min("key").alias("key"), first("buckets").alias("buckets")
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    nodes_with_roots = materialize(
        _with_roots(
            nodes.drop("buckets"), _build_component_forest(nodes, texts, similarity)
        ),
        "rooted-nodes",
    )
    component_keys = materialize(
        nodes_with_roots.groupBy("root").agg(F.min("key").alias("keeper")),
        "component-keepers",
    )
    canonical_by_digest = nodes_with_roots.join(component_keys, "root").select(
        "digest", "keeper"
    )
    canonical_key = coalesce("keeper", "key").alias("keeper")
    return sketches.join(canonical_by_digest, "digest", "left").select(
        "key", "n_shingles", canonical_key
    )


def _with_roots(nodes: DataFrame, forest: DataFrame) -> DataFrame:
    return nodes.join(forest, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes."""
    words = split_words(texts, get_bytes_except(WHITE_SPACE), lower_ascii=True)
    n_words = np.diff(words.bounds)
    # Pad short texts to one full shingle with a sentinel value that represents no word.
    n_padding = np.where(n_words > 0, np.maximum(shingle_words - n_words, 0), 0)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], n_padding), 0)
    shingles = build_ngrams(
        padded_hashes, lengths_to_offsets(n_words + n_padding), shingle_words
    )
    sorted_hashes = [
        np.sort(hashes) for hashes in np.split(shingles.hashes, shingles.bounds[1:-1])
    ]
    return [hashes[run_start_mask(hashes)] for hashes in sorted_hashes]


def _compute_lsh_bands(
    sets: list[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    signatures = compute_signatures(
        np.concatenate(sets),
        lengths_to_offsets(list(map(len, sets))),
        similarity.n_slots,
    )
    return compute_band_keys(signatures, similarity.band_slots())


def _compute_signatures(similarity: SimilarityConfig, docs: pa.RecordBatch) -> dict:
    sets = shingle_sets(docs["text"], similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    bands = _compute_lsh_bands(sets, similarity)
    return {
        "key": docs["key"],
        "n_shingles": sizes,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
            pa.binary(),
        ),
        "buckets": to_list_array(
            bands.ravel(), np.arange(len(sets) + 1) * bands.shape[1]
        ),
    }


def _list_shingles(similarity: SimilarityConfig, docs: pa.RecordBatch) -> dict:
    sets = shingle_sets(docs["text"], similarity.shingle_words)
    sizes = np.array(list(map(len, sets)))
    return {name: docs[name] for name in ("node", "hub", "is_hub")} | {
        "shingles": to_list_array(
            np.concatenate(sets).view(np.int64), lengths_to_offsets(sizes)
        ),
        "n_shingles": sizes,
        "parity": list(map(build_parity_bitmap, sets)),
        "bands": [
            keys.tobytes()
            for keys in _compute_lsh_bands(sets, similarity).astype(np.uint16)
        ],
    }


def _build_component_forest(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the union-find forest of all verified matches."""
    candidates = _find_candidates(nodes)
    sets = _build_candidate_shingles(candidates, texts, similarity)
    forest = find_roots(_verify_hub_links(sets, similarity))
    unresolved_nodes = _filter_unresolved_buckets(
        _with_roots(candidates.select("node", "buckets"), forest)
    )
    if unresolved_nodes.isEmpty():
        return forest
    unresolved_sets = materialize(
        pick(sets.select("node", "shingles"), unresolved_nodes, "node"), "open-sets"
    )
    prefix_index = materialize(
        build_prefix_index(unresolved_sets, similarity.holds), "prefix-cells"
    )
    if prefix_index.isEmpty():
        return forest
    members = materialize(
        pick(
            sets.select("node", "n_shingles", "parity", "bands"), prefix_index, "node"
        ),
        "cell-members",
    )
    return _link_bucket_members(
        members, unresolved_sets.drop("root"), forest, similarity
    )


def _link_bucket_members(
    members: DataFrame, sets: DataFrame, forest: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the top candidate pairs while that saves many comparisons, then all remaining cross-component pairs."""
    may_defer = True
    while True:
        pairs = surviving_pairs(
            _with_roots(members, forest),
            similarity.holds,
            similarity.tile_shingles,
            may_defer,
        )
        pairs = materialize(pairs, "surviving-pairs")
        n_pairs, has_deferred = pairs.select(
            count("*"), bool_or("has_deferred")
        ).first()
        if not n_pairs:
            return forest
        n_top_candidates = (
            select_top_candidates(pairs).count() if may_defer else n_pairs
        )
        verify_all = not has_deferred and n_pairs <= 2 * n_top_candidates
        links = materialize(
            _confirm_pairs(
                pairs if verify_all else select_top_candidates(pairs), sets, similarity
            ),
            "links",
        )
        if n_links := links.count():
            forest = find_roots(forest.union(links))
        if verify_all:
            return forest
        may_defer = n_links > _EXTRA_PASS_THRESHOLD * n_top_candidates


def _explode_buckets(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("bucket", explode("buckets")).drop("buckets")


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``, each with its ``hub`` and an ``is_hub`` flag marking potential hubs.

    A node's weight is the total size of its shared buckets. The original document of a duplicate cluster appears in
    all of the cluster's large buckets, so it has the highest weight.
    """
    members = _explode_buckets(nodes)
    buckets = collect_list("bucket").alias("buckets")
    shared_buckets = materialize(
        members.groupBy("bucket").count().filter("count > 1"), "shared-buckets"
    )
    weighted_nodes = (
        pick(members, shared_buckets, "bucket")
        .groupBy("node", "key")
        .agg(F.sum("count").alias("weight"), buckets)
    )
    members = _explode_buckets(materialize(weighted_nodes, "bucket-members"))
    hubs = materialize(
        members.groupBy("bucket").agg(F.max(struct("weight", "node")).alias("hub")),
        "bucket-hubs",
    )
    is_hub = bool_or(col("hub.node") == col("node")).alias("is_hub")
    candidates = (
        members.join(hubs, "bucket")
        .groupBy("node", "key")
        .agg(F.max("hub").alias("hub"), is_hub, buckets)
    )
    return materialize(candidates, "candidates")


def _build_candidate_shingles(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build full shingle sets only for nodes that share a bucket, since the sets are larger than the text."""
    candidate_keys = candidates.select(
        "key", "node", col("hub.node").alias("hub"), "is_hub"
    )
    candidate_texts = (
        pick(texts, candidate_keys, "key").dropDuplicates(["key"]).drop("key")
    )
    schema = "node long, hub long, is_hub boolean, shingles array<long>, n_shingles long, parity binary, bands binary"
    return materialize(
        map_text_slices(candidate_texts, partial(_list_shingles, similarity), schema),
        "shingle-sets",
    )


def _shingle_count(shingles: str | Column) -> Column:
    return size(shingles).cast("long")


def _filter_similar_pairs(pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    is_similar = similarity.holds(
        _shingle_count(array_intersect("shingles", "others")),
        _shingle_count("shingles"),
        _shingle_count("others"),
    )
    return pairs.filter(is_similar).select("node", col("other").alias("root"))


def _verify_hub_links(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    hubs = sets.filter("is_hub").select("node", "shingles").toDF("other", "others")
    return _filter_similar_pairs(
        sets.filter("node <> hub")
        .withColumnRenamed("hub", "other")
        .join(hubs, "other"),
        similarity,
    )


def _confirm_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    other_sets, _ = split_by_bloom_filter(sets.toDF("other", "others"), pairs, "other")
    return _filter_similar_pairs(
        pick(sets, pairs, "node").join(other_sets.hint("merge"), "other"), similarity
    )


def _filter_unresolved_buckets(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``root`` from the buckets that span multiple components."""
    members = _explode_buckets(materialize(nodes, "placed-nodes"))
    buckets = members.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_open")
    )
    unresolved_members = members.join(
        materialize(buckets.filter("is_open"), "open-buckets"), "bucket"
    )
    return materialize(
        unresolved_members.select("node", "root").distinct(), "open-nodes"
    )
