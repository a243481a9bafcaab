"""Changes in a plan's prices and provider network between monthly editions.

Window functions in this module run over a single plan's editions, so each partition has one row per month.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    exp,
    inline,
    lag,
    lead,
    log,
    struct,
    when,
)

from ratelake.analytics.prices import (
    PLAN_KEY,
    aggregate_group_rates,
    filter_by_documents,
    with_tins,
)
from ratelake.functions.npi import is_ten_digits
from ratelake.functions.text import null_to_zero
from ratelake.storage import stage

EDITION_KEY = [*PLAN_KEY, "edition_date"]
PRICE_KEY = [*PLAN_KEY, "tin_value", "billing_code"]
# PRICE_KEY reordered for sorting, which is much faster with a high-cardinality column first.
SERIES_KEY = ["tin_value", "billing_code", *PLAN_KEY]


def get_plan_editions(documents: DataFrame) -> DataFrame:
    """Return each plan's editions with the previous and next dates, keeping the highest document id for reissues."""
    plan_window = Window.partitionBy(PLAN_KEY).orderBy("edition_date")
    editions = documents.groupBy(EDITION_KEY).agg(
        F.max("document_id").alias("document_id")
    )
    adjacent_dates = {
        "previous_date": lag("edition_date").over(plan_window),
        "next_date": lead("edition_date").over(plan_window),
    }
    return stage(editions.withColumns(adjacent_dates), "editions")


def filter_referenced_documents(documents: DataFrame, df: DataFrame) -> DataFrame:
    return documents.join(
        df.select("document_id").distinct(), "document_id", "left_semi"
    )


def get_edition_prices(
    rates: DataFrame, members: DataFrame, editions: DataFrame
) -> DataFrame:
    """Return the lowest base ``rate`` per edition, TIN and billing code, joined with the edition's columns."""
    rates, members = filter_by_documents(editions, rates, members)
    return (
        with_tins(aggregate_group_rates(rates, F.min("negotiated_rate")), members)
        .groupBy("document_id", "tin_value", "billing_code")
        .agg(F.min("rate").alias("rate"))
        .join(editions, "document_id")
    )


def with_adjacent_rates(prices: DataFrame) -> DataFrame:
    """Add the rates from the plan's previous and next editions, or null where that edition has no such price."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("edition_date")

    def get_adjacent_rate(offset_fn: Callable[[str], Column], date_col: str) -> Column:
        return when(
            offset_fn("edition_date").over(series_window) == col(date_col),
            offset_fn("rate").over(series_window),
        )

    return prices.withColumns(
        {
            "previous_rate": get_adjacent_rate(lag, "previous_date"),
            "next_rate": get_adjacent_rate(lead, "next_date"),
        }
    )


def detect_price_changes(
    rates: DataFrame, members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return prices that were added, removed, raised or lowered since the plan's previous edition."""
    prices = with_adjacent_rates(
        get_edition_prices(
            rates,
            members,
            get_plan_editions(filter_referenced_documents(documents, rates)),
        )
    )
    rate = col("rate")
    previous_rate = col("previous_rate")

    def build_change_event(
        date_col: str, change_type: Column, old_rate: Column, new_rate: Column
    ) -> Column:
        fields = {
            "edition_date": col(date_col),
            "change_type": change_type,
            "old_rate": old_rate,
            "new_rate": new_rate,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    current_change_type = (
        when(previous_rate.isNull(), "added")
        .when(rate > previous_rate, "raised")
        .when(rate < previous_rate, "lowered")
    )
    next_change_type = when(col("next_rate").isNull(), "removed")
    events = array(
        build_change_event(
            "edition_date",
            when(col("previous_date").isNotNull(), current_change_type),
            previous_rate,
            rate,
        ),
        build_change_event("next_date", next_change_type, rate, col("next_rate")),
    )
    changes = prices.select(*PRICE_KEY, inline(events)).dropna(
        subset=["edition_date", "change_type"]
    )
    return changes.select(
        *EDITION_KEY, "tin_value", "billing_code", "change_type", "old_rate", "new_rate"
    )


def compute_price_index(
    rates: DataFrame, members: DataFrame, documents: DataFrame
) -> DataFrame:
    """Compute a chained price index (base 100) per plan from the prices present in consecutive editions."""
    editions = get_plan_editions(filter_referenced_documents(documents, rates))
    log_ratio = log("rate") - log("previous_rate")
    steps = (
        with_adjacent_rates(get_edition_prices(rates, members, editions))
        .groupBy("document_id")
        .agg(count(log_ratio).alias("n_compared"), avg(log_ratio).alias("log_step"))
    )
    log_index = F.sum(null_to_zero("log_step")).over(
        Window.partitionBy(PLAN_KEY).orderBy("edition_date")
    )
    return editions.join(steps, "document_id", "left").select(
        *EDITION_KEY,
        null_to_zero("n_compared").alias("n_compared"),
        exp("log_step").alias("step_ratio"),
        (100 * exp(log_index)).alias("price_index"),
    )


def compute_provider_churn(members: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the providers who joined, left or returned to the plan's network in each edition."""
    editions = get_plan_editions(filter_referenced_documents(documents, members))
    last_seen = lag("edition_date").over(
        Window.partitionBy(*PLAN_KEY, "npi").orderBy("edition_date")
    )
    counts = (
        members.filter(is_ten_digits(col("npi")))
        .select("document_id", "npi")
        .distinct()
        .join(editions, "document_id")
        .withColumn("last_seen", last_seen)
        .groupBy("document_id")
        .agg(
            count("*").alias("n_providers"),
            count_if(col("last_seen") == col("previous_date")).alias("n_stayed"),
            count_if(col("last_seen") < col("previous_date")).alias("n_returned"),
        )
    )
    previous_count = lag("n_providers").over(
        Window.partitionBy(PLAN_KEY).orderBy("edition_date")
    )
    has_previous = col("previous_date").isNotNull()
    return (
        editions.join(counts, "document_id", "left")
        .fillna(0)
        .select(
            *EDITION_KEY,
            "previous_date",
            "n_providers",
            when(has_previous, col("n_providers") - col("n_stayed")).alias("n_joined"),
            (previous_count - col("n_stayed")).alias("n_left"),
            when(has_previous, col("n_returned")).alias("n_returned"),
        )
    )


def merge_price_periods(prices: DataFrame) -> DataFrame:
    """Merge consecutive validity periods with the same rate, up to the first edition that changes or removes it."""
    rate = col("rate")
    with_boundaries = with_adjacent_rates(prices).withColumns(
        {
            "opens": ~rate.eqNullSafe(col("previous_rate")),
            "closes": ~rate.eqNullSafe(col("next_rate")),
        }
    )
    series_window = Window.partitionBy(SERIES_KEY).orderBy("edition_date")
    period_start = F.max(when(col("opens"), col("valid_from"))).over(series_window)
    periods = with_boundaries.withColumn("valid_from", period_start).filter("closes")
    return periods.select(*PRICE_KEY, "valid_from", "valid_to", "rate")
