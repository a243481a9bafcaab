"""Persisted price history with validity periods (SCD Type 2) that handles late-arriving and reissued editions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, when

from ratelake.analytics.editions import (
    SERIES_KEY,
    filter_referenced_documents,
    get_edition_prices,
    get_plan_editions,
    merge_price_periods,
)
from ratelake.analytics.prices import PLAN_KEY
from ratelake.sinks.commits import KeyedTable
from ratelake.storage import stage, staging_scope

_SCHEMA = (
    "payer_name string, plan_name string, tin_value string, billing_code string, "
    "valid_from date, valid_to date, rate double, document_id long"
)


class RateHistory:
    """Price validity periods per plan, TIN and billing code.

    The editions merged so far are tracked in the same table as the periods, as rows with a ``document_id`` and a null
    TIN, so both are updated in a single commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, _SCHEMA, [*SERIES_KEY, "valid_from"])

    def _current(self, versions: DataFrame) -> DataFrame:
        """Return the latest version of each key, excluding deleted keys.

        ``versions`` must include every version of the keys it contains. A key has at most one version per batch.
        """
        with_latest_batch = versions.withColumn(
            "latest", F.max("batch").over(Window.partitionBy(self.table.keys))
        )
        return with_latest_batch.filter("batch = latest AND is_removed IS NULL").drop(
            "batch", "latest", "is_removed"
        )

    def _period_versions(self) -> DataFrame:
        return (
            self.table.versions()
            .filter(col("tin_value").isNotNull())
            .drop("document_id")
        )

    def periods(self) -> DataFrame:
        return self._current(self._period_versions())

    def editions(self) -> DataFrame:
        merged_editions = self._current(
            self.table.versions().filter(col("tin_value").isNull())
        )
        return merged_editions.select(
            *PLAN_KEY, col("valid_from").alias("edition_date"), "document_id"
        )

    @staging_scope()
    def merge(self, documents: DataFrame, rates: DataFrame, members: DataFrame) -> None:
        """Incrementally merge a batch of documents. Source rows from earlier batches are not required.

        New editions only affect periods that overlap the date range from the preceding edition to the following one.
        Those periods are expanded to one row per edition in that range, unioned with the new prices and merged back
        into periods. Only changed periods are written.
        """
        existing_editions = stage(self.editions(), "known-editions")
        editions = get_plan_editions(
            existing_editions.union(
                filter_referenced_documents(documents, rates).select(
                    existing_editions.columns
                )
            )
        )
        new_editions = stage(
            editions.join(existing_editions, "document_id", "left_anti"), "arrived"
        )
        min_id, max_id = new_editions.select(
            F.min("document_id"), F.max("document_id")
        ).first()
        if min_id is None:
            return
        # Unlike the join with the new editions, this predicate can be pushed down to skip files and row groups.
        rates, members = (
            df.filter(col("document_id").between(min_id, max_id))
            for df in (rates, members)
        )
        edition_date = col("edition_date")
        first_date = col("first_date")
        last_date = col("last_date")
        affected_ranges = new_editions.groupBy(PLAN_KEY).agg(
            F.min(coalesce("previous_date", edition_date)).alias("first_date"),
            F.max(coalesce("next_date", edition_date)).alias("last_date"),
        )
        valid_from = col("valid_from")
        valid_to = col("valid_to")
        candidate_periods = self._current(
            self._period_versions()
            .join(affected_ranges, PLAN_KEY)
            .filter(valid_from <= last_date)
        )
        affected_periods = stage(
            candidate_periods.filter(valid_to.isNull() | (first_date < valid_to)),
            "touched-periods",
        )
        existing_prices = (
            affected_periods.join(
                editions.join(new_editions, "document_id", "left_anti"), PLAN_KEY
            )
            .filter(
                edition_date.between(greatest(valid_from, first_date), last_date)
                & (valid_to.isNull() | (edition_date < valid_to))
            )
            .withColumn(
                "valid_from",
                when(edition_date == first_date, valid_from).otherwise(edition_date),
            )
            .withColumn(
                "valid_to",
                when(edition_date == last_date, valid_to).otherwise(col("next_date")),
            )
        )
        new_prices = get_edition_prices(rates, members, new_editions)
        new_prices = new_prices.withColumns(
            {"valid_from": edition_date, "valid_to": col("next_date")}
        )
        merged_periods = merge_price_periods(
            new_prices.union(existing_prices.select(new_prices.columns))
        )
        stored_periods = affected_periods.select(
            *self.table.keys,
            valid_to.alias("stored_end"),
            col("rate").alias("stored_rate")
        )
        changes = (
            merged_periods.join(stored_periods, self.table.keys, "full")
            .filter(
                ~(
                    valid_to.eqNullSafe(col("stored_end"))
                    & col("rate").eqNullSafe(col("stored_rate"))
                )
            )
            .withColumn("is_removed", when(col("rate").isNull(), True))
            .unionByName(
                new_editions.withColumn("valid_from", edition_date),
                allowMissingColumns=True,
            )
        )
        self.table.add_batch(changes.select(*self.table.schema.names, "is_removed"))
