"""Service price benchmarks: distributions, rankings and comparisons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    col,
    count,
    exp,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    log,
    sqrt,
    struct,
    substring,
    when,
)

from ratelake.analytics.prices import (
    GROUP_KEY,
    SERVICE_KEY,
    filter_base_prices,
    filter_dollar_prices,
    aggregate_group_rates,
    get_group_npis,
    filter_by_documents,
    get_provider_markets,
    with_tins,
)
from ratelake.functions.text import size_or_zero, null_to_empty
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.operators.grouping import repartition_by_keys
from ratelake.operators.joins import join_group_members
from ratelake.operators.matching import rename_group_key
from ratelake.operators.ranking import (
    top_n_per_key,
    lower_quantile,
    quantile,
    rank_values,
)
from ratelake.operators.rates import explode_prices, is_dollar_price
from ratelake.storage import scratch_dir, stage, store

# Floating-point tolerance, so that a value exactly on the trimming threshold is not dropped.
_ROUNDING_MARGIN = 1 + 1e-10


def _weighted_mean(value: Column) -> Column:
    return F.sum(value * col("weight")) / F.sum("weight")


def compute_price_distribution(rates: DataFrame) -> DataFrame:
    """Compute exact summary statistics of dollar prices per billing code, class and modifier."""
    return (
        rank_values(filter_dollar_prices(rates), SERVICE_KEY, "negotiated_rate")
        .groupBy(SERVICE_KEY)
        .agg(
            F.sum("weight").alias("n_rows"),
            F.min("value").alias("min_rate"),
            quantile(0.25).alias("p25"),
            quantile(0.5).alias("median"),
            quantile(0.75).alias("p75"),
            quantile(0.9).alias("p90"),
            F.max("value").alias("max_rate"),
            _weighted_mean(col("value")).alias("mean_rate"),
        )
    )


def _distinct_rollup(
    df: DataFrame, keys: list[str], rollup_cols: list[str]
) -> DataFrame:
    """Return the distinct rows at each rollup level, with rolled-up columns set to null.

    Unlike grouping sets, this needs no shuffle if the input is already partitioned by the keys.
    """
    levels = df.withColumn("depth", explode(lit(list(range(len(rollup_cols) + 1)))))
    masked_cols = [
        when(col("depth") > i, col(name)).alias(name)
        for i, name in enumerate(rollup_cols)
    ]
    return levels.select(*keys, *masked_cols).distinct()


def _build_cohorts(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each NPI's ``cohort`` (providers with identical markets) and each cohort's areas at all rollup levels."""
    markets = stage(get_provider_markets(registry), "markets")
    cohorts = group_identical_sets(markets, ["npi"]).select(
        "npi", col("canonical.npi").alias("cohort")
    )
    cohorts = stage(cohorts, "cohorts")
    cohort_markets = markets.join(cohorts.filter(col("npi") == col("cohort")), "npi")
    return cohorts, stage(
        _distinct_rollup(cohort_markets, ["cohort"], ["state", "taxonomy_code"]),
        "cohort-areas",
    )


def compute_regional_benchmarks(
    rates: DataFrame, members: DataFrame, registry: DataFrame
) -> DataFrame:
    """Summarize base prices per code by specialty and state, by state, and overall. Each (NPI, rate) counts once.

    Each NPI belongs to one cohort, so observations are pre-aggregated per cohort and only the counts fan out to areas.
    Few rows repeat within a join task, so aggregation happens after the shuffle, in partitions of bounded size.
    """
    area_key = ["billing_code", "state", "taxonomy_code"]
    provider_key = ["npi", "billing_code"]
    cohorts, areas = _build_cohorts(registry)
    registered_members = stage(
        get_group_npis(members).join(cohorts, "npi"), "listed-members"
    )
    provider_rates = join_group_members(
        filter_base_prices(rates),
        repartition_by_keys(registered_members, [*GROUP_KEY, "npi"]),
        GROUP_KEY,
    )
    # The null-rate rollup row represents the provider, so provider and observation counts share one shuffle.
    observations = _distinct_rollup(
        repartition_by_keys(provider_rates, provider_key),
        [*provider_key, "cohort"],
        ["negotiated_rate"],
    )
    counts = stage(
        observations.groupBy("cohort", "billing_code", "negotiated_rate").count(),
        "observations",
    )
    counts = counts.join(areas, "cohort")
    rate_counts = repartition_by_keys(
        counts.dropna(subset="negotiated_rate"), [*area_key, "negotiated_rate"]
    )
    ranked = rank_values(rate_counts, area_key, "negotiated_rate", "count")
    provider_counts = counts.filter(col("negotiated_rate").isNull()).select(
        *area_key, "count"
    )
    level = (
        when(col("state").isNull(), "all")
        .when(col("taxonomy_code").isNull(), "state")
        .otherwise("specialty")
    )
    return (
        ranked.unionByName(provider_counts, allowMissingColumns=True)
        .groupBy(level.alias("level"), *area_key)
        .agg(
            F.sum("count").alias("n_providers"),
            F.sum("weight").alias("n_observations"),
            F.min("value").alias("min_rate"),
            quantile(0.5).alias("median_rate"),
            F.max("value").alias("max_rate"),
        )
    )


def find_cheapest_providers(
    rates: DataFrame,
    members: DataFrame,
    registry: DataFrame,
    documents: DataFrame,
    n: int = 5,
) -> DataFrame:
    """Return the ``n`` providers with the lowest base price per code and three-digit ZIP in the latest edition."""
    documents_with_rates = documents.join(
        rates.select("document_id").distinct(), "document_id", "left_semi"
    )
    latest_date = documents_with_rates.agg(F.max("edition_date")).first()[0]
    latest_documents = documents.filter(col("edition_date") == lit(latest_date)).select(
        "document_id", "payer_name"
    )
    areas = registry.filter(col("zip").rlike(r"\A[0-9]{5}")).select(
        "npi", substring("zip", 1, 3).alias("area")
    )
    rates, members = filter_by_documents(latest_documents, rates, members)
    min_rates = aggregate_group_rates(rates, F.min("negotiated_rate")).join(
        latest_documents, "document_id"
    )
    provider_rates = (
        join_group_members(min_rates, get_group_npis(members), GROUP_KEY)
        .groupBy("billing_code", "npi")
        .agg(F.min(struct("rate", "payer_name")).alias("best"))
        .join(areas.distinct(), "npi")
        .select("billing_code", "area", "npi", "best.*")
    )
    cheapest = top_n_per_key(
        provider_rates, ["billing_code", "area"], ["rate", "npi"], n, "place"
    )
    return cheapest.select("billing_code", "area", "place", "npi", "rate", "payer_name")


def compare_payers(
    rates: DataFrame, members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the lowest and highest price across payers for each TIN, billing code and month."""
    key = ["edition_date", "tin_value", "billing_code"]
    editions = documents.select("document_id", "payer_name", "edition_date")
    return (
        with_tins(
            aggregate_group_rates(rates, F.min("negotiated_rate")).join(
                editions, "document_id"
            ),
            members,
        )
        .groupBy(*key, "payer_name")
        .agg(F.min("rate").alias("rate"))
        .groupBy(key)
        .agg(
            count("*").alias("n_payers"),
            F.min(struct("rate", "payer_name"))["payer_name"].alias("low_payer"),
            F.min("rate").alias("low_rate"),
            F.min(struct(-col("rate"), "payer_name"))["payer_name"].alias("high_payer"),
            F.max("rate").alias("high_rate"),
        )
        .filter(col("n_payers") >= 2)
        .withColumn("spread", col("high_rate") / col("low_rate"))
    )


def rank_tins(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Rank TINs by their highest base price within each document and billing code."""
    partition_key = ["document_id", "billing_code"]
    prices = with_tins(aggregate_group_rates(rates, F.max("negotiated_rate")), members)
    prices = stage(
        prices.groupBy(*partition_key, "tin_value").agg(F.max("rate").alias("rate")),
        "tin-prices",
    )
    ranks = rank_values(prices, partition_key, "rate").withColumnRenamed(
        "value", "rate"
    )
    return prices.join(ranks, [*partition_key, "rate"]).select(
        *prices.columns,
        col("total").alias("n_tins"),
        (col("below") + 1).alias("rate_rank"),
        (col("below") / greatest(col("total") - 1, lit(1))).alias("percentile"),
        (col("top") - col("rate")).alias("gap_to_top"),
    )


def compute_modifier_effects(rates: DataFrame, documents: DataFrame) -> DataFrame:
    """Summarize the ratio of a service's modified price to its unmodified price, per payer and modifier."""
    service_key = ["document_id", "provider_reference", "billing_code", "billing_class"]
    key = ["payer_name", "billing_code_modifier"]
    modifier = col("billing_code_modifier")
    min_rates = (
        filter_dollar_prices(rates)
        .groupBy(*service_key, modifier)
        .agg(F.min("negotiated_rate").alias("rate"))
        .withColumn("service", struct(*service_key))
    )
    unmodified_rates = min_rates.filter(modifier.isNull()).select(
        "service", col("rate").alias("plain_rate")
    )
    ratios = (
        min_rates.filter(modifier.isNotNull())
        .join(unmodified_rates, "service")
        .join(documents, "document_id")
        .withColumn("ratio", col("rate") / col("plain_rate"))
    )
    return (
        rank_values(ratios, key, "ratio")
        .groupBy(key)
        .agg(
            F.sum("weight").alias("n_ratios"),
            F.sum(when(col("value") < 1, col("weight")).otherwise(0)).alias("n_lower"),
            quantile(0.5).alias("median_ratio"),
        )
    )


def summarize_prices_by_place_of_service(items: DataFrame) -> DataFrame:
    """Summarize dollar prices per billing code and place of service, weighted by provider group count."""
    key = ["billing_code", "service_code"]
    service_codes = array_remove(array_distinct(array_compact("service_code")), "")
    prices = (
        explode_prices(
            items, ["billing_code"], n_ids=size_or_zero("rate.provider_references")
        )
        .filter(col("billing_code") != "")
        .filter(is_dollar_price() & (col("negotiated_rate") > 0) & (col("n_ids") > 0))
        .withColumn("place", explode_outer(service_codes))
        .withColumn("service_code", null_to_empty("place"))
    )
    return (
        rank_values(prices, key, "negotiated_rate", "n_ids", n_prices=count("*"))
        .groupBy(key)
        .agg(
            F.sum("n_prices").alias("n_prices"),
            F.sum("weight").alias("total_weight"),
            _weighted_mean(col("value")).alias("mean_rate"),
            lower_quantile(0.5).alias("median_rate"),
        )
    )


def compute_provider_weighted_percentiles(
    rates: DataFrame, members: DataFrame
) -> DataFrame:
    """Compute price percentiles per billing code, weighting each price by its provider count."""
    group_sizes = stage(
        get_group_npis(members).groupBy(GROUP_KEY).agg(count("*").alias("n_providers")),
        "group-sizes",
    )
    weighted = rename_group_key(filter_dollar_prices(rates)).join(
        group_sizes, GROUP_KEY
    )
    return (
        rank_values(weighted, ["billing_code"], "negotiated_rate", "n_providers")
        .groupBy("billing_code")
        .agg(
            F.sum("weight").alias("total_weight"),
            *[lower_quantile(p / 100).alias(f"p{p}") for p in (10, 50, 90, 99)],
        )
    )


def compute_trimmed_benchmarks(
    rates: DataFrame, max_deviations: float = 3.0
) -> DataFrame:
    """Compute the geometric mean and range of base prices per code after iterative sigma clipping of log prices.

    The retained rates always form one interval, so each pass needs only the distinct rates and one row of state
    per code. Codes that have converged are excluded from later passes.
    """
    counts = (
        filter_base_prices(rates)
        .groupBy("billing_code", "negotiated_rate")
        .agg(count("*").alias("weight"))
    )
    counts = stage(counts.withColumn("log_rate", log("negotiated_rate")), "rate-counts")
    # Take moments about the code's most common rate to avoid catastrophic cancellation in the variance.
    active_codes = counts.groupBy("billing_code").agg(
        F.sum("weight").alias("n_rows"),
        F.max(struct("weight", "log_rate"))["log_rate"].alias("origin"),
        lit(float("-inf")).alias("floor"),
        lit(float("inf")).alias("ceiling"),
    )
    active_codes = stage(active_codes, "codes")
    state_dir = scratch_dir(rates.sparkSession, "trimming")
    n_rounds = 0
    while n_rounds == 0 or not active_codes.isEmpty():
        state = store(
            _run_trimming_pass(counts, active_codes, max_deviations),
            f"{state_dir}/n_rounds={n_rounds}",
        )
        active_codes = state.filter(~col("settled"))
        n_rounds = n_rounds + 1
    converged = rates.sparkSession.read.parquet(state_dir).filter("settled")
    n_rounds_col = col("n_rounds").cast("int")
    return converged.select(
        "billing_code",
        "n_rows",
        "n_kept",
        n_rounds_col,
        "typical_rate",
        "low_rate",
        "high_rate",
    )


def _run_trimming_pass(
    counts: DataFrame, active_codes: DataFrame, max_deviations: float
) -> DataFrame:
    """Compute statistics for the rates within each code's bounds, and tighten the bounds for the next pass."""
    offset = col("log_rate") - col("origin")
    mean = col("mean")
    threshold = (
        max_deviations
        * _ROUNDING_MARGIN
        * sqrt(greatest(col("mean_square") - mean * mean, lit(0.0)))
    )
    all_within_bounds = (col("lowest") >= mean - threshold) & (
        col("highest") <= mean + threshold
    )
    return (
        counts.join(active_codes, "billing_code")
        .filter(offset.between(col("floor"), col("ceiling")))
        .groupBy("billing_code", "n_rows", "origin")
        .agg(
            F.sum("weight").alias("n_kept"),
            _weighted_mean(offset).alias("mean"),
            _weighted_mean(offset * offset).alias("mean_square"),
            F.min(offset).alias("lowest"),
            F.max(offset).alias("highest"),
            F.min("negotiated_rate").alias("low_rate"),
            F.max("negotiated_rate").alias("high_rate"),
        )
        .withColumns(
            {
                "typical_rate": exp(col("origin") + mean),
                "settled": all_within_bounds
                | (threshold == 0)
                | (col("lowest") == col("highest")),
                "floor": greatest(mean - threshold, "lowest"),
                "ceiling": least(mean + threshold, "highest"),
            }
        )
    )
