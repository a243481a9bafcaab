"""Exact distinct member counts across groups, without repeatedly exploding each group's members.

Members are assigned dense IDs, and each group is encoded as a sparse bitmap of its non-zero 64-bit words. A union
of groups is then a bitwise OR per word, which supports map-side aggregation and whole-stage codegen.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    struct,
)

from ratelake.storage import stage

WORDS_PER_PAGE = 64


def assign_dense_ids(members: DataFrame, order_cols: list[str]) -> DataFrame:
    """Add a unique ``number``, consecutive within each sorted partition, so adjacent members share bitmap words."""
    sorted_members = members.repartitionByRange(*order_cols).sortWithinPartitions(
        *order_cols
    )
    return stage(
        sorted_members.withColumn("number", monotonically_increasing_id()), "numbers"
    )


def build_bitmaps(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build a bounded list of bitmap ``words`` per group and ``page`` from each member's ``number`` and ``weight``.

    Each entry holds the word index, its ``bits`` and the total weight of its members.
    """
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), (col("number") % 64).cast("int")
    )
    words = members.groupBy(*group_cols, shiftright("number", 6).alias("word")).agg(
        bit_or(bit_mask).alias("bits"), F.sum("weight").alias("weight")
    )
    pages = words.groupBy(*group_cols, expr(f"word div {WORDS_PER_PAGE}").alias("page"))
    return stage(
        pages.agg(collect_list(struct("word", "bits", "weight")).alias("words")),
        "bitmaps",
    )


def count_members_by_key(
    facts: DataFrame, bitmaps: DataFrame, group_cols: list[str], key_col: str
) -> DataFrame:
    """Compute ``n_groups``, distinct ``n_members`` and ``n_pairs`` per key. Facts must be unique per group and key.

    ``n_pairs`` is the sum of fact ``count`` times member weight over all fact-member pairs. Facts are exploded
    by their group's pages and joined on the page as well, which spreads a very large group across many tasks.
    """
    pages = bitmaps.groupBy(group_cols).agg(collect_list("page").alias("pages"))
    words = (
        facts.join(pages, group_cols)
        .select(
            *group_cols, key_col, "count", posexplode("pages").alias("page_pos", "page")
        )
        .join(bitmaps, [*group_cols, "page"])
        .select(
            key_col, "count", "page_pos", posexplode("words").alias("word_pos", "entry")
        )
    )
    counts_per_word = words.groupBy(key_col, "entry.word").agg(
        count_if(col("page_pos") + col("word_pos") == 0).alias("n_groups"),
        bit_count(bit_or("entry.bits")).alias("n_members"),
        F.sum(col("count") * col("entry.weight")).alias("n_pairs"),
    )
    return counts_per_word.groupBy(key_col).agg(
        *[F.sum(name).alias(name) for name in ("n_groups", "n_members", "n_pairs")]
    )
