"""Rate table filters and projections shared by the reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ratelake.operators.joins import join_group_members, skew_join
from ratelake.operators.matching import rename_group_key
from ratelake.operators.ranking import compute_medians
from ratelake.operators.rates import is_dollar_price
from ratelake.storage import stage_concurrently

GROUP_KEY = ["document_id", "provider_group_id"]
PLAN_KEY = ["payer_name", "plan_name"]
SERVICE_KEY = ["billing_code", "billing_class", "billing_code_modifier"]


def filter_by_documents(documents: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    return [table.join(documents, "document_id", "left_semi") for table in tables]


def filter_dollar_prices(rates: DataFrame) -> DataFrame:
    """Keep rates with a positive dollar amount and a non-null billing code."""
    return rates.filter(
        col("billing_code").isNotNull()
        & is_dollar_price()
        & (col("negotiated_rate") > 0)
    )


def filter_base_prices(rates: DataFrame) -> DataFrame:
    """Keep prices that are comparable across providers: professional fees without a modifier."""
    is_base = (col("billing_class") == "professional") & col(
        "billing_code_modifier"
    ).isNull()
    return rename_group_key(filter_dollar_prices(rates).filter(is_base)).select(
        *GROUP_KEY, "billing_code", "negotiated_rate"
    )


def aggregate_group_rates(rates: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate to one base ``rate`` per group and code, before a join with members fans out the rows."""
    return (
        filter_base_prices(rates)
        .groupBy(*GROUP_KEY, "billing_code")
        .agg(agg_expr.alias("rate"))
    )


def get_group_tins(members: DataFrame) -> DataFrame:
    return members.select(*GROUP_KEY, "tin_value").dropna(subset="tin_value").distinct()


def get_group_npis(members: DataFrame) -> DataFrame:
    return members.select(*GROUP_KEY, "npi").distinct()


def get_group_codes(rates: DataFrame) -> DataFrame:
    return (
        rename_group_key(rates)
        .select(*GROUP_KEY, "billing_code")
        .dropna(subset="billing_code")
        .distinct()
    )


def with_tins(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Join each group-level fact row to every TIN in its group."""
    return skew_join(
        *stage_concurrently(facts=facts, tins=get_group_tins(members)), GROUP_KEY
    )


def get_provider_codes(rates: DataFrame, members: DataFrame) -> DataFrame:
    """Return the distinct (NPI, billing code) pairs for which any of the NPI's groups has a rate."""
    return (
        join_group_members(get_group_codes(rates), get_group_npis(members), GROUP_KEY)
        .select("npi", "billing_code")
        .distinct()
    )


def compute_median_prices(rates: DataFrame, group_labels: DataFrame) -> DataFrame:
    """Compute the median ``price`` of distinct base rates per code and label. ``group_labels`` maps groups to labels."""
    keys = [
        *(name for name in group_labels.columns if name not in GROUP_KEY),
        "billing_code",
    ]
    amounts = (
        join_group_members(filter_base_prices(rates), group_labels, GROUP_KEY)
        .select(*keys, "negotiated_rate")
        .distinct()
    )
    return compute_medians(amounts, keys, "negotiated_rate", "price")


def get_provider_markets(registry: DataFrame) -> DataFrame:
    """Return the distinct non-null (NPI, state, specialty) combinations in the registry."""
    return registry.select("npi", "state", "taxonomy_code").dropna().distinct()
