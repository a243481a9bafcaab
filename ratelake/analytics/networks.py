"""Provider network membership and network comparison metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratelake.analytics.prices import (
    GROUP_KEY,
    PLAN_KEY,
    get_group_codes,
    get_provider_markets,
)
from ratelake.functions.npi import is_ten_digits
from ratelake.functions.text import null_to_zero
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.storage import stage

MARKET_KEY = ["state", "taxonomy_code"]

# HyperLogLog sketches of 2**14 registers: at most 16 KB each, with a standard error under 1%.
_HLL_LG_CONFIG_K = 14


def _get_listed_providers(members: DataFrame) -> DataFrame:
    return members.filter(is_ten_digits(col("npi"))).select("document_id", "npi")


def compute_payer_overlap(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute the shared provider count and Jaccard similarity for each pair of payers, per month.

    Providers are pre-aggregated by the set of payers that list them, so payer pairs are generated once per
    set rather than once per provider.
    """
    payer_sets = (
        _get_listed_providers(members)
        .distinct()
        .join(documents, "document_id")
        .groupBy("edition_date", "npi")
        .agg(sort_array(collect_set("payer_name")).alias("payers"))
        .groupBy("edition_date", "payers")
        .count()
    )
    exploded_payers = stage(payer_sets, "payer-sets").withColumn(
        "payer_a", explode("payers")
    )
    is_ordered = col("payer_a") < col("payer_b")
    pair_key = ["edition_date", "payer_a", "payer_b"]
    payer_sizes = exploded_payers.groupBy("edition_date", "payer_a").agg(
        F.sum("count").alias("n_a")
    )
    payer_pairs = exploded_payers.withColumn("payer_b", explode("payers")).filter(
        is_ordered
    )
    shared_counts = payer_pairs.groupBy(pair_key).agg(F.sum("count").alias("n_shared"))
    return (
        payer_sizes.join(
            payer_sizes.toDF("edition_date", "payer_b", "n_b"), "edition_date"
        )
        .filter(is_ordered)
        .join(shared_counts, pair_key, "left")
        .select(*pair_key, "n_a", "n_b", null_to_zero("n_shared").alias("n_shared"))
        .withColumn("jaccard", jaccard_similarity())
    )


def jaccard_similarity() -> Column:
    return col("n_shared") / (col("n_a") + col("n_b") - col("n_shared"))


def compute_market_coverage(
    members: DataFrame, registry: DataFrame, n_buckets: int = 64
) -> DataFrame:
    """Compute each document's share of the providers in each state and specialty, including zero-coverage rows.

    The result is a cross join of documents and markets. Documents are hashed into ``n_buckets`` buckets and
    market sizes are replicated to every bucket, so the join runs in parallel without an unbounded broadcast.
    """
    markets = get_provider_markets(registry)
    in_network = members.select("document_id", "npi").distinct()
    in_network_counts = (
        in_network.join(markets, "npi").groupBy("document_id", *MARKET_KEY).count()
    )
    market_sizes = markets.groupBy(MARKET_KEY).agg(count("*").alias("n_registered"))
    bucket = pmod(F.hash("document_id"), lit(n_buckets))
    documents = members.select("document_id").distinct().withColumn("block", bucket)
    return (
        documents.join(
            market_sizes.withColumn(
                "block", explode(sequence(lit(0), lit(n_buckets - 1)))
            ),
            "block",
        )
        .join(in_network_counts, ["document_id", *MARKET_KEY], "left")
        .select(
            "document_id",
            *MARKET_KEY,
            "n_registered",
            null_to_zero("count").alias("n_in_network"),
        )
        .withColumn("coverage", col("n_in_network") / col("n_registered"))
    )


def compute_market_concentration(members: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the Herfindahl-Hirschman index over TINs and find the largest TIN, per state and specialty."""
    affiliations = (
        members.select("npi", "tin_value")
        .dropna()
        .distinct()
        .join(get_provider_markets(registry), "npi")
    )
    tin_size = col("count")
    market_size = F.sum("count")
    return (
        affiliations.groupBy(*MARKET_KEY, "tin_value")
        .count()
        .groupBy(MARKET_KEY)
        .agg(
            market_size.alias("n_affiliations"),
            count("*").alias("n_tins"),
            (10000 * F.sum(F.pow(tin_size, 2)) / F.pow(market_size, 2)).alias("hhi"),
            F.min(struct(-tin_size, "tin_value"))["tin_value"].alias("top_tin"),
            (F.max(tin_size) / market_size).alias("top_share"),
        )
    )


def map_canonical_groups(members: DataFrame) -> DataFrame:
    """Map each group to its canonical group: the first one across all documents with an identical roster."""
    return group_identical_sets(members.distinct(), GROUP_KEY).select(
        *GROUP_KEY,
        col("canonical.document_id").alias("canonical_document_id"),
        col("canonical.provider_group_id").alias("canonical_group_id"),
        col("set_size").alias("n_members"),
        "n_copies",
    )


def deduplicate_rosters(members: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return one copy of each distinct roster, keyed by its canonical group."""
    is_canonical = (col("document_id") == col("canonical_document_id")) & (
        col("provider_group_id") == col("canonical_group_id")
    )
    return members.join(mapping.filter(is_canonical), GROUP_KEY, "left_semi").distinct()


def _build_hll_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch. Values are hashed first because the sketch would otherwise skip ''."""
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _HLL_LG_CONFIG_K
    )


def _estimate_union_cardinality(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def estimate_code_reach(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Estimate distinct providers and TINs per code, joining one sketch per group instead of every member row."""
    sketches = members.groupBy(GROUP_KEY).agg(
        _build_hll_sketch("npi").alias("npis"),
        _build_hll_sketch("tin_value").alias("tins"),
    )
    return (
        get_group_codes(rates)
        .join(stage(sketches, "group-sketches"), GROUP_KEY)
        .groupBy("billing_code")
        .agg(
            _estimate_union_cardinality("npis").alias("approx_npis"),
            _estimate_union_cardinality("tins").alias("approx_tins"),
        )
    )


def build_network_sketches(members: DataFrame) -> DataFrame:
    """Build one HLL sketch of providers per document. A new edition only appends a row."""
    return (
        _get_listed_providers(members)
        .groupBy("document_id")
        .agg(_build_hll_sketch("npi").alias("providers"))
    )


def estimate_network_sizes(sketches: DataFrame, documents: DataFrame) -> DataFrame:
    """Estimate distinct providers per document, plan, payer and overall, using only the sketches."""
    level = (
        when(grouping("payer_name") == 1, "all")
        .when(grouping("plan_name") == 1, "payer")
        .when(grouping("document_id") == 1, "plan")
        .otherwise("document")
    )
    return (
        sketches.join(documents, "document_id")
        .rollup(*PLAN_KEY, "document_id")
        .agg(
            level.alias("level"),
            count("*").alias("n_documents"),
            _estimate_union_cardinality("providers").alias("approx_providers"),
        )
        .select("level", *PLAN_KEY, "document_id", "n_documents", "approx_providers")
    )
