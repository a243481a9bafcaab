"""Resolve a document's provider references, flatten them into provider rows and compute summary statistics.

Group IDs are scoped to their document. ``scope`` is the name of the column that identifies the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from ratelake.functions.evaluation import evaluate_once
from ratelake.functions.npi import is_present, format_npi, format_npi_list
from ratelake.functions.strict_json import compact
from ratelake.functions.text import (
    size_or_zero,
    null_to_empty,
    null_to_zero,
    pipe_join,
    strip_whitespace,
)
from ratelake.operators.joins import MAX_ROWS_PER_KEY
from ratelake.operators.ranking import top_n_per_key
from ratelake.sources.remote import is_remote
from ratelake.storage import stage


def _response_join_key(responses: DataFrame, scope: str) -> list[str]:
    """Return the join key: ``location``, plus ``scope`` if responses were fetched per document."""
    return [scope, "location"] if scope in responses.columns else ["location"]


def _join_remote_responses(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    group_id = null_to_zero("provider_group_id").alias("provider_group_id")
    remote = entries.filter(is_remote()).select(scope, "entry_id", group_id, "location")
    return remote.join(responses, _response_join_key(responses, scope))


def _get_local_entries(entries: DataFrame, scope: str) -> DataFrame:
    group_id = null_to_zero("provider_group_id").alias("provider_group_id")
    return entries.filter(~is_remote()).select(
        scope, "entry_id", group_id, "provider_groups"
    )


def _get_successful_payloads(responses: DataFrame) -> DataFrame:
    """Return successful responses with ``n_salts``, the number of salt buckets for their exploded provider rows."""
    n_npis = size_or_zero(flatten(array_compact("provider_groups.npi")))
    n_salts = least(
        "n_entries", 1 + floor(col("n_entries") / MAX_ROWS_PER_KEY * n_npis)
    )
    return (
        responses.filter(col("outcome") == "ok")
        .withColumn("n_salts", n_salts)
        .drop("outcome", "n_entries")
    )


def _get_fetched_entries(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    """Return successfully fetched remote entries, without their provider groups."""
    return _join_remote_responses(
        entries, _get_successful_payloads(responses).drop("provider_groups"), scope
    )


def _keep_last_per_id(candidates: DataFrame, scope: str, *order_cols: str) -> DataFrame:
    return top_n_per_key(
        candidates, [scope, "provider_group_id"], [desc(name) for name in order_cols]
    )


def resolve_references(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    """Return all local entries plus the last successfully fetched remote entry for each group ID.

    Entries are deduplicated before their groups are joined, so a heavily referenced payload is not shuffled per
    reference. Instead it is replicated to a few salt buckets, and its references are distributed across them.
    """
    latest_entries = _keep_last_per_id(
        _get_fetched_entries(entries, responses, scope), scope, "entry_id"
    )
    salted_payloads = _get_successful_payloads(responses).withColumn(
        "salt", explode(sequence(lit(0), col("n_salts") - 1))
    )
    remote = (
        latest_entries.withColumn("salt", pmod(xxhash64(scope, "entry_id"), "n_salts"))
        .join(salted_payloads, [*_response_join_key(responses, scope), "salt"])
        .select(scope, "entry_id", "provider_group_id", "provider_groups")
    )
    local = _get_local_entries(entries, scope)
    return local.withColumn("is_remote", lit(False)).unionByName(
        remote.withColumn("is_remote", lit(True))
    )


def _get_candidate_ids(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    keys = [scope, "provider_group_id"]
    return (
        _get_local_entries(entries, scope)
        .select(keys)
        .union(_get_fetched_entries(entries, responses, scope).select(keys))
    )


def build_lookup(entries: DataFrame, responses: DataFrame, scope: str) -> DataFrame:
    """Return one group list per ID, preferring remote entries over local ones, then later entries over earlier ones."""
    keys = [scope, "provider_group_id"]
    selected_entries = _keep_last_per_id(
        resolve_references(entries, responses, scope), scope, "is_remote", "entry_id"
    )
    counts = (
        _get_candidate_ids(entries, responses, scope)
        .groupBy(keys)
        .agg(count("*").alias("n_candidates"))
    )
    return selected_entries.join(counts, keys).select(
        *keys, "entry_id", "is_remote", "n_candidates", "provider_groups"
    )


def get_failed_fetches(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    """Return remote entries whose fetch failed, with the failure reason."""
    failures = responses.filter(col("outcome") != "ok").withColumnRenamed(
        "outcome", "reason"
    )
    failed_entries = _join_remote_responses(entries, failures, scope)
    return failed_entries.select(
        "entry_id", scope, "provider_group_id", "location", "reason"
    )


def get_failures_with_fallback(
    entries: DataFrame, responses: DataFrame, scope: str
) -> DataFrame:
    """Return failed entries, flagging those whose group ID is resolved by another entry in the same document."""
    failures = get_failed_fetches(entries, responses, scope)
    resolved_ids = stage(
        _get_candidate_ids(entries, responses, scope).distinct(), "ids"
    ).withColumn("covered", lit(True))
    joined = failures.join(resolved_ids, [scope, "provider_group_id"], "left")
    return joined.select(
        *failures.columns, col("covered").isNotNull().alias("id_covered")
    )


def summarize_fetches(responses: DataFrame) -> DataFrame:
    """Return the fetch outcome, number of referencing entries and number of fetched groups per location."""
    n_groups = when(col("outcome") == "ok", size_or_zero("provider_groups")).alias(
        "n_groups"
    )
    return responses.select("location", "outcome", "n_entries", n_groups)


def explode_members(
    rows: DataFrame,
    carried: list[str],
    trim: bool = False,
    compact_tokens: bool = False,
) -> DataFrame:
    """Explode ``provider_groups`` into one row per NPI, with its group's TIN.

    By default NPIs are left as is and null placeholders are dropped. With ``trim``, whitespace is stripped and
    only blank NPIs are dropped. With ``compact_tokens``, a JSON array or object given as an NPI is minified.
    """
    token = col("token")
    text = format_npi(token)
    if compact_tokens:
        text = when(
            token.startswith("[") | token.startswith("{"), compact(token)
        ).otherwise(text)
    members = (
        rows.select(*carried, inline("provider_groups"))
        .select(*carried, "tin", explode("npi").alias("token"))
        .withColumn("npi", evaluate_once(strip_whitespace(text) if trim else text))
        .select(
            *carried,
            "npi",
            null_to_empty("tin.type").alias("tin_type"),
            null_to_empty("tin.value").alias("tin_value")
        )
    )
    return members.filter(col("npi") != "" if trim else is_present(col("npi")))


def build_provider_rows(
    references: DataFrame, scope: str, **npi_options: bool
) -> DataFrame:
    """Build the provider table with one row per NPI occurrence, keeping duplicates."""
    normalized_references = references.withColumn(
        "provider_group_id", null_to_zero("provider_group_id")
    )
    return explode_members(
        normalized_references, [scope, "provider_group_id"], **npi_options
    )


def format_npi_lists(entries: DataFrame) -> DataFrame:
    """Format each inline group's NPIs as a pipe-delimited string, preserving source order."""
    return (
        entries.select(
            "entry_id", posexplode("provider_groups.npi").alias("group_pos", "tokens")
        )
        .withColumn("texts", format_npi_list("tokens"))
        .select(
            "entry_id",
            "group_pos",
            pipe_join("texts").alias("npis"),
            size_or_zero("texts").alias("n_npis"),
        )
    )


def concat_tin_values() -> Column:
    """Concatenate the TIN values of ``provider_groups`` into a pipe-delimited string, preserving order."""
    return pipe_join("provider_groups.tin.value").alias("tin_values")


def count_references(entries: DataFrame, responses: DataFrame, scope: str) -> DataFrame:
    """Count local, remote, failed and resolved references per document."""
    remote = _join_remote_responses(
        entries, responses.select("location", "outcome"), scope
    )
    local = entries.filter(~is_remote()).select(scope)
    return (
        remote.unionByName(local, allowMissingColumns=True)
        .groupBy(scope)
        .agg(
            count_if(col("outcome").isNull()).alias("n_local"),
            count("outcome").alias("n_remote"),
            count_if(col("outcome") != "ok").alias("n_failed"),
            count_distinct(
                when(col("outcome") == "ok", col("provider_group_id"))
            ).alias("n_remote_resolved"),
        )
        .withColumn("n_resolved", col("n_local") + col("n_remote_resolved"))
    )


def describe_references(references: DataFrame, scope: str) -> DataFrame:
    """Compute reference, group and NPI statistics per document. Accepts raw entries or resolved references."""
    reference_counts = references.groupBy(scope).agg(
        count("*").alias("n_references"),
        F.sum(size_or_zero("provider_groups")).alias("n_groups"),
    )
    npi_counts = (
        explode_members(references, [scope])
        .groupBy(scope)
        .agg(count("*").alias("n_npis"), count_distinct("npi").alias("n_unique_npis"))
    )
    return reference_counts.join(npi_counts, scope, "left").select(
        scope,
        "n_references",
        "n_groups",
        (col("n_groups") / col("n_references")).alias("groups_per_reference"),
        null_to_zero("n_npis").alias("n_npis"),
        null_to_zero("n_unique_npis").alias("n_unique_npis"),
        try_divide(null_to_zero("n_npis"), "n_groups").alias("npis_per_group"),
    )


def compute_tin_type_shares(references: DataFrame, scope: str) -> DataFrame:
    """Compute the count and percentage of groups by TIN type for each document."""
    counts = (
        references.select(scope, explode("provider_groups.tin.type").alias("tin_type"))
        .groupBy(scope, null_to_empty("tin_type").alias("tin_type"))
        .agg(count("*").alias("n_groups"))
    )
    totals = counts.groupBy(scope).agg(F.sum("n_groups").alias("total"))
    return counts.join(totals, scope).select(
        *counts.columns, (100 * col("n_groups") / col("total")).alias("pct")
    )
