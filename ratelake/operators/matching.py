"""Match registry providers to their negotiated rates for each service.

Memberships are joined to the registry first, so the much larger rate table is joined only once. Reports use
per-group counts or membership bitmaps and never materialize the full set of matches.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_or,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    getbit,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
)

from ratelake.functions.text import null_to_zero
from ratelake.operators.bitmaps import (
    build_bitmaps,
    count_members_by_key,
    assign_dense_ids,
)
from ratelake.operators.joins import count_rows_per_key, packed_join, skew_join
from ratelake.operators.ranges import find_ranges, join_into_ranges
from ratelake.operators.ranking import top_n_per_key
from ratelake.schemas import PROVIDER_ROW_SCHEMA, REGISTRY_COLUMNS
from ratelake.storage import stage, stage_concurrently

# Memory overhead in bytes per broadcast registry record, excluding its string data.
_RECORD_OVERHEAD = 200
# More codes per band give longer packed arrays, but each task writes one file per code in its band.
_CODES_PER_BAND = 64
# The bands in which a provider has rates are stored as a 64-bit mask.
_MAX_BANDS = 64
_SERVICE = [
    "billing_code",
    "billing_code_type",
    "negotiation_arrangement",
    "negotiated_type",
    "billing_class",
]

MATCH_ORDER = ("npi", "negotiated_rate")
MATCH_COLUMNS = [
    *REGISTRY_COLUMNS,
    "provider_group_id",
    "tin_type",
    "tin_value",
    "negotiated_rate",
    "billing_code",
    "billing_code_type",
    "negotiation_arrangement",
    "negotiated_type",
    "billing_class",
]


def rename_group_key(rates: DataFrame) -> DataFrame:
    """Rename the rate table's group key to match the provider table."""
    return rates.withColumnRenamed("provider_reference", "provider_group_id")


def deduplicate_registry(registry: DataFrame) -> DataFrame:
    """Deduplicate on the full registry record, so an NPI with two addresses keeps both rows."""
    return registry.select(REGISTRY_COLUMNS).distinct()


def count_records_per_npi(registry: DataFrame) -> DataFrame:
    """Count distinct registry records per NPI, which is the join fan-out for that provider's rates."""
    return stage(
        deduplicate_registry(registry)
        .groupBy("npi")
        .agg(count("*").alias("n_records")),
        "record-counts",
    )


def get_registered_members(
    members: DataFrame, registry: DataFrame, scope: str
) -> DataFrame:
    """Return the distinct memberships whose NPI is in the registry."""
    return (
        members.join(registry, "npi", "left_semi")
        .select(scope, *PROVIDER_ROW_SCHEMA.names)
        .distinct()
    )


def build_provider_directory(
    members: DataFrame, registry: DataFrame, scope: str
) -> DataFrame:
    """Join distinct memberships to distinct registry records on NPI."""
    return _get_distinct_memberships(members, scope).join(
        deduplicate_registry(registry), "npi"
    )


def join_directory(
    rates: DataFrame, directory: DataFrame, scope: str, *carried: str
) -> DataFrame:
    """Join rates to a staged directory on provider group, splitting large groups across tasks."""
    return skew_join(
        rename_group_key(rates), directory, [scope, "provider_group_id"]
    ).select(*carried, scope, *MATCH_COLUMNS)


def match_rates(
    rates: DataFrame, members: DataFrame, registry: DataFrame, scope: str, *carried: str
) -> DataFrame:
    """Join each rate row to every registered provider in its group, passing through any ``carried`` rate columns."""
    return join_directory(
        rates,
        stage(build_provider_directory(members, registry, scope), "directory"),
        scope,
        *carried,
    )


def match_range_partitioned(
    rates: DataFrame,
    members: DataFrame,
    registry: DataFrame,
    scope: str,
    rows_per_task: int = 1_250_000,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Like :func:`match_rates`, but range-partition the output by NPI and rate within each billing code.

    Matches are computed once and shuffled once, without their registry records. The records are broadcast if their
    measured size fits in ``max_broadcast_bytes``, and otherwise shuffled to the partitions that need them. Providers
    with no membership are excluded from that size. Sorting a partition takes about 400 bytes of memory per row.
    """
    member_records = registry.join(members.select("npi").distinct(), "npi", "left_semi")
    records, memberships = stage_concurrently(
        records=deduplicate_registry(member_records),
        rosters=get_registered_members(members, registry, scope),
    )
    record_bytes = octet_length(concat_ws("", *REGISTRY_COLUMNS)) + _RECORD_OVERHEAD
    can_broadcast = (
        records.select(null_to_zero(F.sum(record_bytes))).first()[0]
        <= max_broadcast_bytes
    )
    group_rates = rename_group_key(rates).drop("billing_code_modifier")
    group_cols = [scope, "provider_group_id"]
    if not can_broadcast:
        return _match_in_bands(
            group_rates, memberships, records, group_cols, rows_per_task
        ).select(scope, *MATCH_COLUMNS)
    matches = join_into_ranges(
        group_rates,
        memberships,
        group_cols,
        ["billing_code", *MATCH_ORDER],
        rows_per_task,
    )
    return matches.join(broadcast(records), "npi").select(scope, *MATCH_COLUMNS)


def _match_in_bands(
    rates: DataFrame,
    memberships: DataFrame,
    records: DataFrame,
    group_cols: list[str],
    rows_per_task: int,
) -> DataFrame:
    """Range-partition matches by NPI within bands (hash buckets of billing codes).

    Registry records are shuffled once per band instead of once per match. A member's rates in a band are shuffled
    as packed arrays of amounts and service IDs, and exploded only in the target partition.
    """
    service = struct(*_SERVICE).alias("service")
    packed_cols = ["number", "negotiated_rate"]
    service_ids, sizes = stage_concurrently(
        numbers=rates.select(_SERVICE)
        .distinct()
        .select(service, monotonically_increasing_id().alias("number")),
        sizes=count_rows_per_key(rates, memberships, group_cols),
    )
    n_codes = service_ids.select("service.billing_code").distinct().count()
    n_bands = min(math.ceil(n_codes / _CODES_PER_BAND), _MAX_BANDS) or 1
    services = service_ids.withColumn(
        "band", pmod(F.hash("service.billing_code"), n_bands)
    )
    rates = rates.withColumn("band", pmod(F.hash("billing_code"), n_bands))
    ranges = find_ranges(
        rates, memberships, group_cols, sizes, ["band", *MATCH_ORDER], rows_per_task
    )
    provider_ranges = stage(
        ranges.span(_get_provider_bands(rates, memberships, group_cols, n_bands)),
        "provider-ranges",
    )
    range_bounds = [
        F.min("first_range").alias("first_range"),
        F.max("last_range").alias("last_range"),
    ]
    services = services.join(
        provider_ranges.groupBy("band").agg(*range_bounds), "band"
    ).drop("band")

    encoded_rates = (
        rates.select(*group_cols, "band", "negotiated_rate", service)
        .join(service_ids, "service")
        .drop("service")
    )
    packed_matches = ranges.send(
        ranges.place_packs(
            packed_join(encoded_rates, memberships, group_cols, packed_cols, sizes)
        )
    )
    # A sort-merge join leaves the matches ordered by NPI, which saves most comparisons in the final sort.
    matches = ranges.attach(
        packed_matches, records.join(provider_ranges, "npi"), ["npi", "band"], "merge"
    )
    matches = matches.select(
        "*",
        inline(arrays_zip(*[col("pack")[name].alias(name) for name in packed_cols])),
    )
    return ranges.attach(matches, services, ["number"], "shuffle_hash").select(
        "*", "service.*"
    )


def _get_provider_bands(
    rates: DataFrame, memberships: DataFrame, group_cols: list[str], n_bands: int
) -> DataFrame:
    """Return one row per NPI and band in which any of the provider's groups has a rate."""
    group_masks = rates.groupBy(group_cols).agg(
        bit_or(expr("shiftleft(1L, band)")).alias("bands")
    )
    provider_masks = (
        memberships.join(group_masks, group_cols)
        .groupBy("npi")
        .agg(bit_or("bands").alias("bands"))
    )
    bands = F.filter(
        sequence(lit(0), lit(n_bands - 1)), lambda band: getbit("bands", band) == 1
    )
    return provider_masks.select("npi", explode(bands).alias("band"))


def _get_distinct_memberships(members: DataFrame, scope: str) -> DataFrame:
    return members.select(scope, *PROVIDER_ROW_SCHEMA.names).distinct()


def summarize_by_code(
    rates: DataFrame, members: DataFrame, registry: DataFrame, scope: str
) -> DataFrame:
    """Compute exact match, provider and group counts per billing code.

    Provider IDs are ordered by each provider's first group. Member sets repeat, so most fit in one or two bitmap words.
    """
    group_cols = [scope, "provider_group_id"]
    npi_occurrences = members.select("npi", struct(*group_cols).alias("group"))
    npi_occurrences = npi_occurrences.unionByName(
        deduplicate_registry(registry).select("npi"), allowMissingColumns=True
    )
    n_records = count_if(isnull("group"))
    providers = npi_occurrences.groupBy("npi").agg(
        F.min("group").alias("home"), n_records.alias("weight")
    )
    provider_ids = assign_dense_ids(
        providers.filter("home IS NOT NULL AND weight > 0"), ["home", "npi"]
    )
    bitmaps = build_bitmaps(
        _get_distinct_memberships(members, scope).join(provider_ids, "npi"), group_cols
    )
    counts = count_members_by_key(
        rename_group_key(rates).groupBy(*group_cols, "billing_code").count(),
        bitmaps,
        group_cols,
        "billing_code",
    )
    return counts.selectExpr(
        "billing_code", "n_pairs AS n_records", "n_members AS n_npis", "n_groups"
    )


def get_top_matches(
    rates: DataFrame, members: DataFrame, registry: DataFrame, scope: str, n: int = 10
) -> DataFrame:
    """Return the first ``n`` matches per billing code, ordered by NPI and rate.

    Only the top ``n`` groups, ranked by their first match, can contribute, and only through their first ``n``
    providers and ``n`` lowest rates. At most ``n ** 3`` candidate matches are therefore generated per code.
    """
    group_cols = [scope, "provider_group_id"]
    rate_keys = [*group_cols, "code"]
    rates = rename_group_key(rates).withColumn("code", struct("billing_code"))
    providers = stage(
        top_n_per_key(
            build_provider_directory(members, registry, scope),
            group_cols,
            ["npi"],
            n,
            "place",
        ),
        "providers",
    )
    first_matches = (
        rates.groupBy(*group_cols, "billing_code")
        .agg(F.min("negotiated_rate").alias("negotiated_rate"))
        .join(
            providers.filter(col("place") == 1).select(*group_cols, "npi"), group_cols
        )
    )
    top_groups = top_n_per_key(
        first_matches, ["billing_code"], list(MATCH_ORDER), n
    ).withColumn("code", struct("billing_code"))
    lowest_rates = top_n_per_key(
        rates.join(stage(top_groups, "leading-groups"), rate_keys, "left_semi"),
        rate_keys,
        ["negotiated_rate"],
        n,
    )
    matches = lowest_rates.join(providers, group_cols).select(scope, *MATCH_COLUMNS)
    return top_n_per_key(
        matches, ["billing_code"], list(MATCH_ORDER), n, "row_no"
    ).select("row_no", *matches.columns)


def compute_match_funnel(
    rates: DataFrame, members: DataFrame, registry: DataFrame, scope: str
) -> DataFrame:
    """Count the rate rows dropped at each matching step and the fan-out of the remaining rows, per document."""
    group_cols = [scope, "provider_group_id"]
    weights = _get_distinct_memberships(members, scope).join(
        count_records_per_npi(registry), "npi", "left"
    )
    fan_outs = weights.groupBy(group_cols).agg(
        null_to_zero(F.sum("n_records")).alias("fan_out")
    )
    n_rows, fan_out = col("count"), col("fan_out")
    return (
        rename_group_key(rates)
        .groupBy(group_cols)
        .count()
        .join(fan_outs, group_cols, "left")
        .groupBy(scope)
        .agg(
            F.sum(n_rows).alias("n_rate_rows"),
            F.sum(when(fan_out.isNull(), n_rows).otherwise(0)).alias("n_dangling"),
            F.sum(when(fan_out == 0, n_rows).otherwise(0)).alias("n_unregistered"),
            F.sum(when(fan_out > 0, n_rows).otherwise(0)).alias("n_matched"),
            F.sum(n_rows * null_to_zero(fan_out)).alias("n_output_rows"),
        )
    )
