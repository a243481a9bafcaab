"""Jobs over very large documents held element by element (``provider_references``, ``in_network_items``)."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.analytics import benchmarks, quality
from ratelake.functions.text import size_or_zero
from ratelake.operators import providers, rates
from ratelake.operators.counting import with_row_counts
from ratelake.plans.resolving import TIMINGS_PATH, PROVIDERS_PATH, resolve_with_timeout
from ratelake.schemas import ITEM_TEXT_COLUMNS
from ratelake.sinks.commits import OutputFolder
from ratelake.sources.deadlines import RecordedDocumentFetcher
from ratelake.sources.remote import (
    OVERALL_TIMEOUT_S,
    fetch_responses,
    live_fetcher,
    recorded_fetcher,
)
from ratelake.sources.tables import load_table, load_tables
from ratelake.storage import scratch_dir, stage

SCOPE = "document_id"


def _load_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "provider_references")


def _load_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "in_network_items")


def _load_entries_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries = _load_entries(spark, data_dir)
    return entries, fetch_responses(
        entries, recorded_fetcher(load_table(spark, data_dir, "remote_payloads"))
    )


def fetch_remote_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch outcome for each referenced URL, using recorded responses."""
    _, responses = _load_entries_and_responses(spark, data_dir)
    return providers.summarize_fetches(responses)


def fetch_live_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch each referenced URL over HTTP and return the outcomes."""
    return providers.summarize_fetches(
        fetch_responses(_load_entries(spark, data_dir), live_fetcher())
    )


def remote_fetch_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose fetch failed, flagging whether another entry resolves the same group id."""
    return providers.get_failures_with_fallback(
        *_load_entries_and_responses(spark, data_dir), SCOPE
    )


def flatten_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten local and fetched provider groups into the provider table."""
    return providers.build_provider_rows(
        providers.resolve_references(
            *_load_entries_and_responses(spark, data_dir), SCOPE
        ),
        SCOPE,
    )


def resolve_within_deadline(
    spark: SparkSession, data_dir: str, deadline_s: float = OVERALL_TIMEOUT_S
) -> DataFrame:
    """Return each document's fetch duration from recorded timings and its provider row count (zero on timeout)."""
    fetcher = RecordedDocumentFetcher(
        load_table(spark, data_dir, "remote_payloads"), deadline_s=deadline_s
    )
    output = OutputFolder(spark, scratch_dir(spark, "resolved"))
    resolve_with_timeout(_load_entries(spark, data_dir), fetcher, SCOPE, output)
    return with_row_counts(
        output.read(TIMINGS_PATH), SCOPE, n_provider_rows=output.read(PROVIDERS_PATH)
    )


def flatten_provider_groups_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider table from inline groups only, trimming NPIs and dropping only blank ones."""
    return providers.build_provider_rows(
        _load_entries(spark, data_dir), SCOPE, trim=True
    )


def normalize_npi_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each inline group's NPIs as plain text."""
    return providers.format_npi_lists(_load_entries(spark, data_dir))


def reference_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a lookup table of the highest-precedence group list per id and return a summary of each row."""
    lookup = stage(
        providers.build_lookup(*_load_entries_and_responses(spark, data_dir), SCOPE),
        "lookup",
    )
    n_groups = size_or_zero("provider_groups").alias("n_groups")
    return lookup.select("*", n_groups, providers.concat_tin_values()).drop(
        "provider_groups"
    )


def reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count local, remote, failed and resolved references per document."""
    return providers.count_references(
        *_load_entries_and_responses(spark, data_dir), SCOPE
    )


def reference_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references, inline groups and NPIs per document, with averages."""
    return providers.describe_references(_load_entries(spark, data_dir), SCOPE)


def tin_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of each document's inline groups by TIN type."""
    return providers.compute_tin_type_shares(_load_entries(spark, data_dir), SCOPE)


def flatten_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rate table, with one row per price and referenced group id."""
    return rates.rate_rows(_load_items(spark, data_dir), SCOPE)


def flatten_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per price, with its places of service, expiration date and notes."""
    return rates.build_price_rows(_load_items(spark, data_dir))


def filter_ffs_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee-for-service items."""
    items = rates.with_defaults(
        rates.filter_fee_for_service(_load_items(spark, data_dir))
    )
    n_rates = size_or_zero("negotiated_rates").alias("n_rates")
    return items.select(
        "item_id",
        SCOPE,
        "negotiation_arrangement",
        "billing_code",
        "billing_code_type",
        n_rates,
    )


def filter_negotiated_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fee-for-service rate rows that are priced in dollars."""
    return rates.rate_rows(
        _load_items(spark, data_dir), SCOPE, only_ffs=True, only_dollars=True
    )


def clean_item_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove null placeholders and surrounding whitespace from item text columns."""
    return rates.clean_items(_load_items(spark, data_dir)).select(
        "item_id", *ITEM_TEXT_COLUMNS
    )


def clean_price_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each price's modifiers and places of service."""
    return rates.normalize_price_lists(_load_items(spark, data_dir))


def item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count items and expected output rows per document."""
    return rates.count_items(_load_items(spark, data_dir), SCOPE)


def inline_group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return prices per NPI for rates with inline provider groups."""
    return rates.build_inline_rate_rows(_load_items(spark, data_dir), SCOPE)


def billing_code_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each billing code with its most frequent name."""
    return quality.build_code_catalog(_load_items(spark, data_dir))


def price_expiry_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's prices by expiry status: expired, expiring, current, open-ended, missing or invalid."""
    return quality.count_by_expiry_status(
        *load_tables(spark, data_dir, "in_network_items", "rate_documents")
    )


def place_of_service_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean and median price per billing code and place of service."""
    return benchmarks.summarize_prices_by_place_of_service(_load_items(spark, data_dir))
