"""Entity resolution for tax ids (TINs) that belong to the same organization."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, greatest, least, reverse, struct

from ratelake.analytics.networks import jaccard_similarity
from ratelake.functions.npi import PLACEHOLDER_NPI, is_ten_digits
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.operators.graph import label_components, build_star_edges
from ratelake.operators.ranking import rank_values
from ratelake.storage import stage


def _get_affiliations(members: DataFrame) -> DataFrame:
    is_valid_npi = is_ten_digits(col("npi")) & (col("npi") != PLACEHOLDER_NPI)
    return stage(
        members.filter(is_valid_npi).select("tin_value", "npi").dropna().distinct(),
        "affiliations",
    )


def resolve_organizations(members: DataFrame) -> DataFrame:
    """Group TINs into organizations using connected components over shared providers."""
    affiliations = _get_affiliations(members)
    edges = build_star_edges(affiliations, "tin_value", ["npi"])
    components = label_components(affiliations, "tin_value", edges, "organization")
    sizes = components.groupBy("organization").agg(
        count_distinct("tin_value").alias("n_tins"),
        count_distinct("npi").alias("n_npis"),
    )
    tins = components.select("tin_value", "organization").distinct()
    return tins.join(stage(sizes, "organizations"), "organization").select(
        *tins.columns, "n_tins", "n_npis"
    )


def find_similar_rosters(
    members: DataFrame, threshold: Fraction = Fraction(4, 5), min_size: int = 3
) -> DataFrame:
    """Return all TIN pairs whose provider sets have a Jaccard similarity of at least ``threshold``.

    Identical rosters are deduplicated to one representative for comparison and expanded only in the result.
    """
    affiliations = _get_affiliations(members)
    tins = group_identical_sets(affiliations, ["tin_value"]).filter(
        col("set_size") >= min_size
    )
    tins = stage(
        tins.select(
            "tin_value",
            col("canonical.tin_value").alias("roster"),
            "set_size",
            "n_copies",
        ),
        "tins",
    )
    representatives = tins.filter(col("tin_value") == col("roster"))
    rosters = stage(
        affiliations.join(representatives, "tin_value").select(
            "roster", "set_size", "npi"
        ),
        "rosters",
    )
    similar_pairs = (
        _find_candidate_roster_pairs(rosters, threshold)
        .join(rosters.select(col("roster").alias("a"), "npi"), "a")
        .join(rosters.select(col("roster").alias("b"), "npi"), ["b", "npi"])
        .groupBy("a", "b", "n_a", "n_b")
        .agg(F.count("*").alias("n_shared"))
        .filter(
            _meets_ratio_threshold(
                col("n_shared"), threshold, col("n_a") + col("n_b") - col("n_shared")
            )
        )
    )
    identical_pairs = representatives.filter(col("n_copies") > 1).select(
        "roster", "roster", "set_size", "set_size", "set_size"
    )

    def get_tins_for_side(side: str) -> DataFrame:
        return tins.select(
            col("roster").alias(side),
            struct("tin_value", "set_size").alias(f"side_{side}"),
        )

    first = least("side_a", "side_b")
    second = greatest("side_a", "side_b")
    return (
        similar_pairs.union(identical_pairs)
        .join(get_tins_for_side("a"), "a")
        .join(get_tins_for_side("b"), "b")
        .filter((col("a") != col("b")) | (col("side_a") < col("side_b")))
        .select(
            first["tin_value"],
            second["tin_value"],
            first["set_size"],
            second["set_size"],
            "n_shared",
        )
        .toDF("tin_a", "tin_b", "n_a", "n_b", "n_shared")
        .withColumn("jaccard", jaccard_similarity())
    )


def _meets_ratio_threshold(count: Column, threshold: Fraction, total: Column) -> Column:
    return count * threshold.denominator >= total * threshold.numerator


def _find_candidate_roster_pairs(rosters: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate candidate pairs using lossless prefix filtering (Xiao et al., WWW 2008).

    With providers sorted by ascending frequency, similar rosters must have overlapping prefixes. Providers
    affiliated with many TINs sort last, so they are rarely used as join keys.
    """
    # The reversed NPI breaks ties uniformly, and the power spreads even the rarest providers over many value buckets.
    sort_keys = rosters.groupBy("npi").agg(
        F.pow(F.count("*") + reverse("npi").cast("long") / 1e10, 16).alias("value")
    )
    keyed_rosters = rosters.join(stage(sort_keys, "rarity"), "npi")
    ranked = rank_values(keyed_rosters, ["roster"], "value").withColumn(
        "remaining", col("total") - col("below")
    )
    prefixes = stage(
        ranked.filter(
            _meets_ratio_threshold(col("remaining"), threshold, col("total"))
        ),
        "prefixes",
    )
    index_prefixes = prefixes.filter(
        _meets_ratio_threshold(
            col("remaining"), 2 * threshold / (1 + threshold), col("total")
        )
    )
    return (
        index_prefixes.select(
            "value", col("roster").alias("a"), col("total").alias("n_a")
        )
        .join(
            prefixes.select(
                "value", col("roster").alias("b"), col("total").alias("n_b")
            ),
            "value",
        )
        .filter(
            (col("n_a") < col("n_b"))
            | ((col("n_a") == col("n_b")) & (col("a") < col("b")))
        )
        .filter(_meets_ratio_threshold(col("n_a"), threshold, col("n_b")))
        .select("a", "b", "n_a", "n_b")
        .distinct()
    )
