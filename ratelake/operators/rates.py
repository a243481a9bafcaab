"""Flatten a document's billable items into price and rate rows. Flattening never requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    when,
)

from ratelake.functions.text import (
    clean_list,
    clean_text,
    size_or_zero,
    null_to_empty,
    null_to_zero,
    pipe_join,
)
from ratelake.operators.providers import explode_members
from ratelake.schemas import ITEM_TEXT_COLUMNS, RATE_ROW_SCHEMA

# Negotiation arrangements treated as fee-for-service, and negotiated types that represent a dollar amount.
FEE_FOR_SERVICE = ("", "ffs")
DOLLAR_TYPES = ("negotiated", "fee schedule")

_SERVICE_COLUMNS = ["billing_code", "billing_code_type", "negotiation_arrangement"]
_PRICE_POSITION_COLUMNS = ["item_id", "rate_pos", "price_pos"]


def is_dollar_price() -> Column:
    return col("negotiated_type").isin(*DOLLAR_TYPES)


def filter_fee_for_service(items: DataFrame) -> DataFrame:
    """Filter out bundle and capitation items. A missing arrangement is treated as fee-for-service."""
    arrangement = col("negotiation_arrangement")
    return items.filter(arrangement.isNull() | arrangement.isin(*FEE_FOR_SERVICE))


def sum_array_sizes(field: str) -> Column:
    """Sum the sizes of an array field across all of an item's rates."""
    return aggregate(
        coalesce(col("negotiated_rates")[field], array()),
        lit(0).cast("long"),
        lambda total, values: total + size_or_zero(values),
    )


def item_row_count() -> Column:
    """Count the rate rows an item would produce, without exploding it."""
    return null_to_zero(
        aggregate(
            "negotiated_rates",
            lit(0).cast("long"),
            lambda total, rate: total
            + size_or_zero(rate["negotiated_prices"])
            * size_or_zero(rate["provider_references"]),
        )
    )


def explode_prices(
    items: DataFrame, item_columns: list[str], **rate_exprs: Column
) -> DataFrame:
    """Return one row per price, as published. ``rate_exprs`` adds columns derived from the parent ``rate``."""
    rates = items.select(
        *item_columns, posexplode("negotiated_rates").alias("rate_pos", "rate")
    ).withColumns(rate_exprs)
    parent_columns = [*item_columns, "rate_pos", *rate_exprs]
    prices = rates.select(
        *parent_columns,
        posexplode("rate.negotiated_prices").alias("price_pos", "price"),
    )
    return prices.select(*parent_columns, "price_pos", "price.*")


def with_defaults(prices: DataFrame) -> DataFrame:
    """Fill null strings with '' and null amounts and IDs with 0."""
    string_exprs = {
        name: null_to_empty(name) for name, dtype in prices.dtypes if dtype == "string"
    }
    numeric_exprs = {
        name: null_to_zero(name)
        for name in ("negotiated_rate", "provider_reference")
        if name in prices.columns
    }
    return prices.withColumns(string_exprs | numeric_exprs)


def rate_rows(
    items: DataFrame,
    document_key: str,
    *,
    only_ffs: bool = False,
    only_dollars: bool = False,
    defaults: bool = True
) -> DataFrame:
    """Build the rate table, with one row per price and referenced group ID. Keeps duplicates and dangling IDs."""
    items = filter_fee_for_service(items) if only_ffs else items
    prices = explode_prices(
        items, [document_key, *_SERVICE_COLUMNS], ids=col("rate.provider_references")
    )
    rate_rows = (
        (prices.filter(is_dollar_price()) if only_dollars else prices)
        .withColumn("billing_code_modifier", pipe_join("billing_code_modifier"))
        .withColumn("provider_reference", explode("ids"))
        .select(document_key, *RATE_ROW_SCHEMA.names)
    )
    return with_defaults(rate_rows) if defaults else rate_rows


def build_price_rows(items: DataFrame) -> DataFrame:
    """Return one row per price, including the fields that the rate table omits."""
    prices = explode_prices(
        items,
        ["item_id", *_SERVICE_COLUMNS],
        n_ids=size_or_zero("rate.provider_references"),
    )
    return with_defaults(prices).select(
        *_PRICE_POSITION_COLUMNS,
        *_SERVICE_COLUMNS,
        "negotiated_rate",
        "negotiated_type",
        "billing_class",
        pipe_join("billing_code_modifier").alias("billing_code_modifier"),
        pipe_join("service_code").alias("service_code"),
        "expiration_date",
        "additional_information",
        "n_ids",
    )


def build_inline_rate_rows(items: DataFrame, document_key: str) -> DataFrame:
    """Return one row per price and NPI in its rate's inline provider groups, which the rate table omits."""
    price_columns = [
        "billing_code",
        "negotiated_rate",
        "negotiated_type",
        "billing_class",
        "billing_code_modifier",
    ]
    prices = (
        explode_prices(
            items,
            ["item_id", document_key, "billing_code"],
            provider_groups=col("rate.provider_groups"),
        )
        .filter(size("provider_groups") > 0)
        .withColumn("billing_code_modifier", pipe_join("billing_code_modifier"))
    )
    members = explode_members(
        with_defaults(prices), ["item_id", document_key, *price_columns]
    )
    return members.select(
        "item_id", document_key, "npi", "tin_type", "tin_value", *price_columns
    )


def clean_items(items: DataFrame) -> DataFrame:
    """Blank out null placeholders and trim whitespace in the item-level text columns."""
    return items.withColumns(
        {name: clean_text(col(name)) for name in ITEM_TEXT_COLUMNS}
    )


def normalize_price_lists(items: DataFrame) -> DataFrame:
    """Clean each price's modifiers and place-of-service codes, dropping empty entries."""
    cleaned_prices = explode_prices(items, ["item_id"]).withColumns(
        {
            "modifiers": clean_list("billing_code_modifier"),
            "service_codes": clean_list("service_code"),
        }
    )
    return cleaned_prices.select(
        *_PRICE_POSITION_COLUMNS,
        pipe_join("modifiers").alias("modifiers"),
        size_or_zero("modifiers").alias("n_modifiers"),
        pipe_join("service_codes").alias("service_codes"),
        size_or_zero("service_codes").alias("n_service_codes"),
    )


def count_items(items: DataFrame, document_key: str) -> DataFrame:
    """Count each document's items and the rate rows and billing code partitions they will produce."""
    item_counts = items.select(
        document_key,
        "billing_code",
        item_row_count().alias("n_rows"),
        size_or_zero("negotiated_rates").alias("n_rates"),
        sum_array_sizes("negotiated_prices").alias("n_prices"),
    )
    return item_counts.groupBy(document_key).agg(
        count("*").alias("n_items"),
        count_if(col("n_rows") == 0).alias("n_empty_items"),
        F.sum("n_rates").alias("n_rates"),
        F.sum("n_prices").alias("n_prices"),
        F.sum("n_rows").alias("n_rate_rows"),
        F.max("n_rows").alias("max_item_rows"),
        count_distinct(when(col("n_rows") > 0, null_to_empty("billing_code"))).alias(
            "n_codes"
        ),
    )
