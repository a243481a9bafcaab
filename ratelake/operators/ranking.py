"""Exact ranks, quantiles and top-N rows for groups of any size.

Spark's ``percentile`` and window functions both process an entire group in one task. This module instead
aggregates each group by distinct value and buckets the values into narrow bands. Bands are ranked in parallel,
and only their totals, a bounded number per group, are shuffled to a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    lit,
    log1p,
    row_number,
    signum,
    struct,
    when,
)

# Bands per unit of log value. A band spans under 2%, and all finite doubles fit in about 91,000 bands.
_BANDS_PER_UNIT = 64


def top_n_per_key(
    df: DataFrame,
    keys: list[str],
    order_cols: list,
    n: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``n`` rows per key, with the row number in ``rank_col`` if given.

    For ``n`` up to 1,000 Spark also applies the limit map-side, which keeps hot keys small.
    """
    row_number_col = rank_col or "_place"
    ranked = df.withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)),
    )
    return ranked.filter(col(row_number_col) <= n).drop("_place")


def rank_values(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    weight_col: str | None = None,
    **extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct ``value``, with its ``weight`` and the cumulative weight ``below`` it.

    Each row has weight 1 unless ``weight_col`` is given. ``total`` is the key's total weight and ``top`` its maximum
    value. ``extra_aggs`` are additional aggregates per value. Null keys are treated like any other key.
    """
    band = floor(signum("value") * log1p(F.abs("value")) * _BANDS_PER_UNIT)
    histogram = (
        df.groupBy(*keys, col(value_col).alias("value"))
        .agg(
            F.sum(weight_col or lit(1)).alias("weight"),
            *[agg_expr.alias(name) for name, agg_expr in extra_aggs.items()]
        )
        .select(
            struct(*keys).alias("key"),
            coalesce(band, lit(0)).alias("band"),
            "value",
            "weight",
            *extra_aggs
        )
    )
    key_window = Window.partitionBy("key")
    bands = (
        histogram.groupBy("key", "band")
        .agg(F.sum("weight").alias("weight"), F.max("value").alias("top"))
        .select(
            "key",
            "band",
            (F.sum("weight").over(key_window.orderBy("band")) - col("weight")).alias(
                "below_band"
            ),
            F.sum("weight").over(key_window).alias("total"),
            F.max("top").over(key_window).alias("top"),
        )
    )
    weight_below_in_band = F.sum("weight").over(
        Window.partitionBy("key", "band").orderBy("value")
    ) - col("weight")
    weight_below = (col("below_band") + weight_below_in_band).alias("below")
    return histogram.join(bands, ["key", "band"]).select(
        "key.*", "value", "weight", weight_below, "total", "top", *extra_aggs
    )


def value_at(position: Column) -> Column:
    """Aggregate :func:`rank_values` output to the value at a zero-based position in ascending order."""
    return F.max(when(col("below") <= position, col("value")))


def quantile(share: float) -> Column:
    """Aggregate :func:`rank_values` output to a quantile, interpolating linearly between adjacent values."""
    position = (col("total") - 1) * share
    low = value_at(floor(position))
    high = value_at(ceil(position))
    if share == 0.5:
        return low / 2 + high / 2
    return low + (high - low) * F.max(position - floor(position))


def lower_quantile(share: float) -> Column:
    """Aggregate :func:`rank_values` output to the smallest value whose cumulative weight fraction reaches ``share``."""
    return F.min(
        when(col("below") + col("weight") >= col("total") * share, col("value"))
    )


def compute_medians(
    df: DataFrame, keys: list[str], value_col: str, output_col: str
) -> DataFrame:
    return (
        rank_values(df, keys, value_col)
        .groupBy(keys)
        .agg(quantile(0.5).alias(output_col))
    )
