"""Skewed many-to-many joins, where a single key can produce a large share of the output."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ratelake.functions.evaluation import evaluate_once
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.storage import stage, stage_concurrently, estimate_task_count

MAX_ROWS_PER_KEY = 500_000


def skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join, spreading each hot key across tasks. Both sides are read twice, so stage expensive inputs first."""
    return salted_join(left, right, keys).drop("salt")


def salted_join(
    left: DataFrame, right: DataFrame, keys: list[str], sizes: DataFrame | None = None
) -> DataFrame:
    """Like :func:`skew_join`, but keep the ``salt`` column. Pass ``sizes`` to reuse :func:`count_rows_per_key` output."""
    left, right = salt_hot_keys(left, right, keys, MAX_ROWS_PER_KEY, sizes)
    # Force a sort-merge join even if one side is small: a broadcast would leave a key's fan-out in the scan task.
    return left.join(right.hint("merge"), [*keys, "salt"])


def packed_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    packed_cols: list[str],
    sizes: DataFrame,
) -> DataFrame:
    """Like :func:`salted_join`, but collapse each salt bucket's left rows that differ only in ``packed_cols``.

    The ``pack`` struct holds one array per packed column, no longer than the number of left rows in the bucket.
    """
    (n_left,), salted_keys = sizes.select(F.sum("n_left")).fillna(0).first(), [
        *keys,
        "salt",
    ]
    salted = salt_hot_keys(left, right, keys, MAX_ROWS_PER_KEY, sizes)
    # A literal salt would be constant-folded into the partitioning, so the aggregation and join would each reshuffle.
    left, right = (
        side.withColumn("salt", evaluate_once(col("salt"))) for side in salted
    )
    packed_left = (
        left.repartition(estimate_task_count(left.sparkSession, n_left), *salted_keys)
        .groupBy(left.drop(*packed_cols).columns)
        .agg(collect_list(struct(*packed_cols)).alias("pack"))
        # Sort so the arrays are deterministic across task retries.
        .withColumn("pack", sort_array("pack"))
        .withColumn(
            "pack", struct(*[col("pack")[name].alias(name) for name in packed_cols])
        )
    )
    return packed_left.join(right.hint("merge"), salted_keys)


def count_rows_per_key(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` for each join key present on both sides."""
    n_left = count("*").alias("n_left")
    n_right = count("*").alias("n_right")
    return left.groupBy(keys).agg(n_left).join(right.groupBy(keys).agg(n_right), keys)


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    max_rows: int,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides so the join yields at most roughly ``max_rows`` rows per salted key.

    Adaptive query execution detects skew by input size, so it misses keys whose moderate inputs multiply into
    billions of rows. This computes the output size first and splits each hot key into a grid of salt buckets,
    each as close to square as the input sizes allow, to minimize row replication.
    """
    sizes = count_rows_per_key(left, right, keys) if sizes is None else sizes
    n_left = col("n_left")
    n_right = col("n_right")
    bucket_width = least(n_right, greatest(lit(math.sqrt(max_rows)), max_rows / n_left))
    grid_dims = [
        ceil(n_left * bucket_width / max_rows).alias("n_down"),
        ceil(n_right / bucket_width).alias("n_across"),
    ]
    hot_keys = stage(
        sizes.filter(n_left / max_rows * n_right > 1).select(*keys, *grid_dims),
        "hot-keys",
    )
    if hot_keys.isEmpty():
        return left.withColumn("salt", lit(0)), right.withColumn("salt", lit(0))
    return _salt_and_replicate(
        left, hot_keys, keys, "down", "across"
    ), _salt_and_replicate(right, hot_keys, keys, "across", "down")


def _salt_and_replicate(
    rows: DataFrame,
    hot_keys: DataFrame,
    keys: list[str],
    split_axis: str,
    replica_axis: str,
) -> DataFrame:
    """Distribute hot-key rows along one axis of the salt grid and replicate them along the other.

    Buckets are assigned by row hash, so task retries are deterministic. Duplicate rows are counted and then
    distributed round-robin, starting from their hash bucket.
    """
    n_buckets = col(f"n_{split_axis}")
    bucket_offset = col("turn")
    salted = (
        rows.join(hot_keys, keys)
        .groupBy(*rows.columns, "n_down", "n_across")
        .agg(count("*").alias("n_identical"))
        .withColumn(
            "turn", explode(sequence(lit(0), least("n_identical", n_buckets) - 1))
        )
        .withColumn(
            split_axis,
            (pmod(xxhash64(*rows.columns), n_buckets) + bucket_offset) % n_buckets,
        )
        .repartition(*keys, split_axis)
        .withColumn(
            "repeat",
            explode(sequence(bucket_offset, col("n_identical") - 1, n_buckets)),
        )
        .withColumn(
            replica_axis, explode(sequence(lit(0), col(f"n_{replica_axis}") - 1))
        )
        .select(
            *rows.columns, (col("down") * col("n_across") + col("across")).alias("salt")
        )
    )
    return salted.unionByName(
        rows.join(hot_keys, keys, "left_anti").withColumn("salt", lit(0))
    )


def join_group_members(
    facts: DataFrame, members: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Join each fact to every member of its group and drop the group columns. Each pair appears at least once.

    The same member set often appears under many group IDs, so identical groups are deduplicated before the join.
    """
    members = stage(members.distinct(), "members")
    canonical_ids = stage(
        group_identical_sets(members, group_cols).select(*group_cols, "canonical"),
        "rosters",
    )
    value_cols = [name for name in facts.columns if name not in group_cols]
    facts, members = stage_concurrently(
        facts=facts.join(canonical_ids, group_cols)
        .select("canonical.*", *value_cols)
        .distinct(),
        members=members.join(
            canonical_ids.filter(col("canonical") == struct(*group_cols)),
            group_cols,
            "left_semi",
        ),
    )
    return skew_join(facts, members, group_cols).drop(*group_cols)
