"""A multiplicative price model that stores its coefficients as tables, so factors can have any cardinality."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log, signum, struct, when

from ratelake.functions.text import null_to_zero
from ratelake.operators.ranking import compute_medians, quantile, rank_values
from ratelake.storage import stage, store

# Log prices are clamped to this magnitude so that exp() stays positive and finite.
_MAX_LOG_PRICE = 700.0


def _level_join_key(factor: tuple[str, ...]) -> Column:
    """Combine a factor's columns into a single null-safe join key."""
    return struct(*factor)


def _add_effect(
    df: DataFrame, factor: tuple[str, ...], effects: DataFrame
) -> DataFrame:
    joined = df.withColumn("level", _level_join_key(factor)).join(
        effects, "level", "left"
    )
    return joined.withColumn("estimate", col("estimate") + null_to_zero("effect")).drop(
        "level", "effect"
    )


@dataclass(frozen=True)
class EffectsModel:
    """Models log price as an intercept plus one effect per factor. Levels unseen in training contribute zero."""

    base: DataFrame
    effects: list[tuple[tuple[str, ...], DataFrame]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        price_col: str,
        factors: list[tuple[str, ...]],
        path: str,
        shrinkage: float = 0.0,
    ):
        """Fit the model by median polish and save it under ``path``.

        Factors are fitted in order using the median residual per level, which is robust to placeholder
        amounts. A factor can be repeated to refine its effects. ``shrinkage`` regularizes the effects of
        multi-column levels with few observations towards zero.
        """
        df = train_df.withColumns({"target": log(price_col), "level": lit(0)})
        base = store(
            compute_medians(df, ["level"], "target", "effect").select("effect"),
            f"{path}/base",
        )
        df = df.withColumn("estimate", base.scalar())
        effects = []
        for step, factor in enumerate(factors):
            df = stage(df, "estimates")
            residuals = df.withColumns(
                {
                    "level": _level_join_key(factor),
                    "residual": col("target") - col("estimate"),
                }
            )
            shrinkage_weight = F.sum("weight") / (
                F.sum("weight") + (shrinkage if len(factor) > 1 else 0)
            )
            levels = rank_values(residuals, ["level"], "residual").groupBy("level")
            table = store(
                levels.agg((quantile(0.5) * shrinkage_weight).alias("effect")),
                f"{path}/step-{step}",
            )
            effects.append((factor, table))
            df = _add_effect(df, factor, table)
        return cls(base, effects)

    @classmethod
    def load(cls, spark: SparkSession, factors: list[tuple[str, ...]], path: str):
        tables = [
            spark.read.parquet(f"{path}/step-{step}") for step in range(len(factors))
        ]
        return cls(spark.read.parquet(f"{path}/base"), list(zip(factors, tables)))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_rate``, which is null only if the model was fitted on an empty dataset."""
        scored = df.withColumn("estimate", self.base.scalar())
        for factor, table in self.effects:
            scored = _add_effect(scored, factor, table)
        estimate = col("estimate")
        clamped = when(
            F.abs(estimate) > _MAX_LOG_PRICE, signum(estimate) * _MAX_LOG_PRICE
        ).otherwise(estimate)
        return scored.select(*df.columns, exp(clamped).alias("predicted_rate"))
