"""Data quality checks and anomaly reports for the published data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from ratelake.analytics.prices import (
    GROUP_KEY,
    SERVICE_KEY,
    filter_dollar_prices,
    get_provider_codes,
)
from ratelake.functions.hashing import row_hash
from ratelake.functions.npi import has_valid_check_digit, is_ten_digits
from ratelake.functions.text import clean_text, null_to_empty, strip_whitespace
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.operators.grouping import deduplicate_rows, repartition_by_keys
from ratelake.operators.matching import rename_group_key
from ratelake.operators.ranking import top_n_per_key, lower_quantile, rank_values
from ratelake.operators.rates import explode_prices, is_dollar_price
from ratelake.storage import stage

OPEN_ENDED_DATE = "9999-12-31"


def find_orphan_groups(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Find group ids that have rates but no members, or members but no rates."""

    def count_by_group(df: DataFrame, distinct_col: str, problem: str) -> DataFrame:
        counts = [
            count("*").alias("n_rows"),
            count_distinct(distinct_col).alias("n_distinct"),
        ]
        return df.groupBy(GROUP_KEY).agg(
            struct(lit(problem).alias("problem"), *counts).alias(problem)
        )

    return (
        count_by_group(rename_group_key(rates), "billing_code", "no_members")
        .join(count_by_group(members, "npi", "no_rates"), GROUP_KEY, "full")
        .filter(col("no_members").isNull() | col("no_rates").isNull())
        .withColumn("side", coalesce("no_members", "no_rates"))
        .select("document_id", col("provider_group_id").alias("group_id"), "side.*")
    )


def find_unmatched_npis(members: DataFrame, registry: DataFrame) -> DataFrame:
    """Find published NPIs that are missing from the registry, with the likely cause."""
    npi = col("npi")
    registered_npis = registry.select("npi").distinct()
    cause = (
        when(col("bare_npi").isNotNull(), "padded")
        .when(~is_ten_digits(npi), "bad_format")
        .when(~has_valid_check_digit(npi), "bad_check_digit")
        .otherwise("not_listed")
    )
    return (
        members.groupBy("npi", *GROUP_KEY)
        .count()
        .join(registry.select("npi"), "npi", "left_anti")
        .groupBy("npi")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_groups"),
            count_distinct("document_id").alias("n_documents"),
        )
        .join(
            registered_npis.toDF("bare_npi"),
            strip_whitespace(npi) == col("bare_npi"),
            "left",
        )
        .select("npi", cause.alias("cause"), "n_rows", "n_groups", "n_documents")
    )


def find_price_conflicts(rates: DataFrame) -> DataFrame:
    """Find services with more than one distinct amount for the same document and group."""
    keys = [name for name in rates.columns if name != "negotiated_rate"]
    return (
        repartition_by_keys(rates, keys)
        .groupBy(keys)
        .agg(
            count_distinct("negotiated_rate").alias("n_amounts"),
            count("*").alias("n_rows"),
            F.min("negotiated_rate").alias("min_rate"),
            F.max("negotiated_rate").alias("max_rate"),
        )
        .filter(col("n_amounts") > 1)
    )


def find_price_outliers(rates: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find dollar prices more than ``factor`` times above or below the lower median for their service."""
    prices = filter_dollar_prices(rates)
    service = struct(*SERVICE_KEY).alias("service")
    ratio = col("ratio")
    ranked = rank_values(prices, SERVICE_KEY, "negotiated_rate")
    medians = ranked.groupBy(service).agg(lower_quantile(0.5).alias("median_rate"))
    return (
        prices.select("document_id", "provider_reference", service, "negotiated_rate")
        .join(stage(medians, "medians"), "service")
        .select(
            "document_id",
            "provider_reference",
            "service.*",
            "negotiated_rate",
            "median_rate",
        )
        .withColumn("ratio", col("negotiated_rate") / col("median_rate"))
        .filter((ratio > factor) | (ratio < 1 / factor))
        .withColumn("direction", when(ratio > factor, "high").otherwise("low"))
    )


def find_frequent_amounts(rates: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find amounts on at least ``min_share`` of dollar-priced rows. Partial aggregation makes exact counts feasible."""
    amount_counts = (
        rates.filter(is_dollar_price())
        .groupBy("negotiated_rate")
        .agg(count("*").alias("approx_rows"))
    )
    amount_counts = stage(amount_counts, "amounts")
    with_total = amount_counts.withColumn(
        "total_rows", amount_counts.agg(F.sum("approx_rows")).scalar()
    )
    return with_total.filter(col("approx_rows") >= min_share * col("total_rows"))


def count_identical_fee_schedules(rates: DataFrame) -> DataFrame:
    """For each group, count the groups in the same document that have an identical fee schedule."""
    distinct_rates = deduplicate_rows(rates)
    return group_identical_sets(
        distinct_rates, ["document_id", "provider_reference"], within=("document_id",)
    ).select(
        "document_id",
        "provider_reference",
        col("set_size").alias("n_lines"),
        col("n_copies").alias("n_sharing"),
        col("canonical.provider_reference").alias("schedule_reference"),
    )


def compute_specialty_code_shares(
    rates: DataFrame, members: DataFrame, registry: DataFrame, rarity_factor: int = 20
) -> DataFrame:
    """Compute the share of each specialty's providers with each code, flagging shares below ``1 / rarity_factor``."""
    specialties = registry.select("npi", "taxonomy_code").dropna().distinct()
    grouped = (
        get_provider_codes(rates, members)
        .join(specialties, "npi")
        .groupBy("taxonomy_code", "billing_code")
    )
    priced_groups = stage(
        rename_group_key(rates)
        .dropna(subset="billing_code")
        .select(GROUP_KEY)
        .distinct(),
        "priced-groups",
    )
    priced_npis = (
        members.join(priced_groups, GROUP_KEY, "left_semi").select("npi").distinct()
    )
    specialty_sizes = (
        specialties.join(priced_npis, "npi")
        .groupBy("taxonomy_code")
        .agg(count("*").alias("n_specialty"))
    )
    return (
        grouped.agg(count("*").alias("n_providers"))
        .join(specialty_sizes, "taxonomy_code")
        .withColumn("share", col("n_providers") / col("n_specialty"))
        .withColumn(
            "off_specialty", rarity_factor * col("n_providers") < col("n_specialty")
        )
    )


def build_code_catalog(items: DataFrame) -> DataFrame:
    """Build a catalog of billing codes, each with its most frequent name."""
    code_key = ["billing_code_type", "billing_code"]
    cleaned = items.select(
        "document_id",
        *[clean_text(col(name)).alias(name) for name in (*code_key, "name")]
    )
    counts = (
        cleaned.filter(col("billing_code") != "")
        .groupingSets(
            [[*code_key, "name"], [*code_key, "document_id"]],
            *code_key,
            "name",
            "document_id"
        )
        .count()
    )
    has_name = col("name") != ""
    return counts.groupBy(code_key).agg(
        F.min(when(has_name, struct(-col("count"), "name")))["name"].alias("name"),
        count_if(has_name).alias("n_names"),
        F.sum(when(col("name").isNotNull(), col("count"))).alias("n_items"),
        count("document_id").alias("n_documents"),
    )


def count_by_expiry_status(
    items: DataFrame, documents: DataFrame, warning_days: int = 90
) -> DataFrame:
    """Count each document's prices by expiry status as of the document's edition date."""
    expiry_text = col("expiration_date")
    expiry_date = when(
        expiry_text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        expiry_text.try_cast("date"),
    )
    status = (
        when(null_to_empty(expiry_text) == "", "missing")
        .when(expiry_text == OPEN_ENDED_DATE, "open_ended")
        .when(col("days_left").isNull(), "invalid")
        .when(col("days_left") < 0, "expired")
        .when(col("days_left") <= warning_days, "expiring")
        .otherwise("current")
    )
    return (
        explode_prices(items, ["document_id", "item_id"])
        .join(documents.select("document_id", "edition_date"), "document_id")
        .withColumn("days_left", datediff(expiry_date, "edition_date"))
        .groupBy("document_id", status.alias("status"))
        .agg(count("*").alias("n_prices"), count_distinct("item_id").alias("n_items"))
    )


def sample_for_audit(rates: DataFrame, n: int = 100, seed: int = 1) -> DataFrame:
    """Sample ``n`` rows per code uniformly without replacement, independent of partitioning and retries.

    Each row gets an exponentially distributed arrival time derived from a hash, and the earliest rows are kept.
    Only the ``n`` earliest of a row's ``c`` duplicates can be selected, so those are generated directly: the
    interarrival time before the j-th is exponential with rate ``c - j + 1``.
    """
    code_key = struct("billing_code").alias("code")
    n_copies = col("n_copies")
    code_counts = stage(
        rates.groupBy(code_key).agg(count("*").alias("n_code_rows")), "code-sizes"
    )

    def add_interarrival_time(elapsed: Column, copy_index: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64("row_hash", copy_index), 12) + 0.5
        ) / 2.0**52
        return elapsed - log(uniform) / (n_copies - copy_index + 1)

    candidates = (
        repartition_by_keys(rates, rates.columns)
        .groupBy(rates.columns)
        .agg(count("*").alias("n_copies"))
        .select("*", code_key, row_hash(rates.columns, seed).alias("row_hash"))
        .withColumn(
            "copy", explode(sequence(lit(1), least(n_copies, lit(n)).cast("int")))
        )
        .withColumn(
            "arrival",
            aggregate(sequence(lit(1), "copy"), lit(0.0), add_interarrival_time),
        )
    )
    sampled = top_n_per_key(candidates, ["billing_code"], ["arrival", "row_hash"], n)
    return sampled.join(code_counts, "code").select(*rates.columns, "n_code_rows")
