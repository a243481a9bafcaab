"""Reports and models over flattened historical editions (``rate_rows``, ``group_members``)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date, trunc

from ratelake.analytics import (
    benchmarks,
    duplicates,
    editions,
    entities,
    models,
    networks,
    quality,
)
from ratelake.plans.history import RateHistory
from ratelake.plans.loading import compact_rates
from ratelake.sources.tables import load_table, load_tables
from ratelake.storage import scratch_dir, stage

RATES = "rate_rows"
MEMBERS = "group_members"
REGISTRY = "provider_registry"
DOCUMENTS = "rate_documents"


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find group ids with rates but no providers, or providers but no rates."""
    return quality.find_orphan_groups(*load_tables(spark, data_dir, RATES, MEMBERS))


def unregistered_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find published NPIs missing from the registry, with the likely cause."""
    return quality.find_unmatched_npis(*load_tables(spark, data_dir, MEMBERS, REGISTRY))


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with conflicting amounts for the same group and document."""
    return quality.find_price_conflicts(load_table(spark, data_dir, RATES))


def compact_rate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated rate table and count duplicates per document and billing code."""
    return compact_rates(
        load_table(spark, data_dir, RATES), scratch_dir(spark, "compacted")
    )


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that differ from their service's median by more than a factor of ten."""
    return quality.find_price_outliers(load_table(spark, data_dir, RATES))


def shared_fee_schedules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups with identical fee schedules."""
    return quality.count_identical_fee_schedules(load_table(spark, data_dir, RATES))


def off_specialty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing code's prevalence per specialty and flag rare combinations."""
    return quality.compute_specialty_code_shares(
        *load_tables(spark, data_dir, RATES, MEMBERS, REGISTRY)
    )


def frequent_rate_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts frequent enough to be likely placeholders."""
    return quality.find_frequent_amounts(load_table(spark, data_dir, RATES))


def sample_rates_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 rate rows per billing code."""
    return quality.sample_for_audit(load_table(spark, data_dir, RATES))


def rate_distribution_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles per service."""
    return benchmarks.compute_price_distribution(load_table(spark, data_dir, RATES))


def state_rate_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price benchmarks per billing code by specialty and state, by state, and overall."""
    return benchmarks.compute_regional_benchmarks(
        *load_tables(spark, data_dir, RATES, MEMBERS, REGISTRY)
    )


def cheapest_providers_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest providers per billing code and postal area."""
    return benchmarks.find_cheapest_providers(
        *load_tables(spark, data_dir, RATES, MEMBERS, REGISTRY, DOCUMENTS)
    )


def payer_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices across payers for the same TIN and service."""
    return benchmarks.compare_payers(
        *load_tables(spark, data_dir, RATES, MEMBERS, DOCUMENTS)
    )


def tin_rate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank TINs by price within each document and billing code."""
    return benchmarks.rank_tins(*load_tables(spark, data_dir, RATES, MEMBERS))


def modifier_price_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each modifier's effect on price per payer."""
    return benchmarks.compute_modifier_effects(
        *load_tables(spark, data_dir, RATES, DOCUMENTS)
    )


def trimmed_rate_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each billing code's typical price and plausible range, excluding outliers."""
    return benchmarks.compute_trimmed_benchmarks(load_table(spark, data_dir, RATES))


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute provider-weighted price percentiles per billing code."""
    return benchmarks.compute_provider_weighted_percentiles(
        *load_tables(spark, data_dir, RATES, MEMBERS)
    )


def rate_changes_between_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices added, removed, raised or lowered in each edition."""
    return editions.detect_price_changes(
        *load_tables(spark, data_dir, RATES, MEMBERS, DOCUMENTS)
    )


def plan_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a chained price index per plan."""
    return editions.compute_price_index(
        *load_tables(spark, data_dir, RATES, MEMBERS, DOCUMENTS)
    )


def network_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report providers joining and leaving each plan's network."""
    return editions.compute_provider_churn(
        *load_tables(spark, data_dir, MEMBERS, DOCUMENTS)
    )


def payer_network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly provider overlap for each pair of payers."""
    return networks.compute_payer_overlap(
        *load_tables(spark, data_dir, MEMBERS, DOCUMENTS)
    )


def network_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each state's specialists in each document's network."""
    return networks.compute_market_coverage(
        *load_tables(spark, data_dir, MEMBERS, REGISTRY)
    )


def market_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure market concentration among TINs per specialty and state."""
    return networks.compute_market_concentration(
        *load_tables(spark, data_dir, MEMBERS, REGISTRY)
    )


def approx_providers_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct providers and TINs with a price for each billing code."""
    return networks.estimate_code_reach(*load_tables(spark, data_dir, RATES, MEMBERS))


def provider_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group TINs into organizations based on shared providers."""
    return entities.resolve_organizations(load_table(spark, data_dir, MEMBERS))


def similar_tin_rosters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of TINs with nearly identical provider rosters."""
    return entities.find_similar_rosters(load_table(spark, data_dir, MEMBERS))


def link_duplicate_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NPIs that refer to the same person or organization."""
    return duplicates.find_duplicate_providers(load_table(spark, data_dir, REGISTRY))


def tin_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each TIN's price level, adjusted for service mix."""
    return models.estimate_price_levels(*load_tables(spark, data_dir, RATES, MEMBERS))


def predict_negotiated_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each service in the latest edition."""
    tables = load_tables(spark, data_dir, RATES, DOCUMENTS)
    return models.predict_latest_prices(*tables, scratch_dir(spark, "model"))


def fill_missing_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict held-out prices per payer, TIN and billing code, and return them with the actual prices."""
    tables = load_tables(spark, data_dir, RATES, MEMBERS, DOCUMENTS)
    return models.predict_hidden_prices(*tables, scratch_dir(spark, "model"))


def infer_provider_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer specialties for unlabeled and held-out providers."""
    return models.infer_specialties(
        *load_tables(spark, data_dir, RATES, MEMBERS, REGISTRY)
    )


def cluster_tin_pricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster TINs into four price tiers."""
    return models.cluster_price_tiers(*load_tables(spark, data_dir, RATES, MEMBERS))


def merge_rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build price validity periods by merging documents in monthly batches, in order of receipt."""
    rates, members, documents = load_tables(spark, data_dir, RATES, MEMBERS, DOCUMENTS)
    history = RateHistory(spark, scratch_dir(spark, "history"))
    month = trunc(to_date("received_at"), "month")
    for (month_start,) in sorted(documents.select(month).distinct().collect()):
        history.merge(documents.filter(month == month_start), rates, members)
    return history.periods()


def canonical_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated rosters and return the mapping from each group to its canonical roster."""
    members = load_table(spark, data_dir, MEMBERS)
    mapping = networks.map_canonical_groups(members)
    networks.deduplicate_rosters(members, mapping).write.parquet(
        scratch_dir(spark, "rosters")
    )
    return mapping


def approx_network_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct provider counts per document, plan, payer and overall from staged sketches."""
    sketches = stage(
        networks.build_network_sketches(load_table(spark, data_dir, MEMBERS)),
        "network-sketches",
    )
    return networks.estimate_network_sizes(
        sketches, load_table(spark, data_dir, DOCUMENTS)
    )
