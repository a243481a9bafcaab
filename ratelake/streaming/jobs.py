"""Streaming jobs. Each returns a writer that still needs a checkpoint location and a trigger.

Deliveries can arrive days or months late, so no job uses a watermark to drop late data.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    get,
    hour,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from ratelake.analytics.prices import GROUP_KEY, PLAN_KEY, filter_dollar_prices
from ratelake.functions.evaluation import evaluate_once
from ratelake.functions.text import null_to_zero
from ratelake.operators.joins import skew_join
from ratelake.operators.matching import join_directory
from ratelake.operators.ranking import top_n_per_key
from ratelake.operators.rates import item_row_count, rate_rows
from ratelake.plans.conversion import FILES, RateOutput, convert_tables
from ratelake.plans.matching import MATCHES_PATH
from ratelake.session import run_together
from ratelake.sinks.commits import KeyedTable, OutputFolder
from ratelake.sources.deadlines import DocumentFetcher
from ratelake.sources.documents import with_digest
from ratelake.sources.remote import Fetcher
from ratelake.storage import exists, stage, staging_scope
from ratelake.streaming.versions import VERSION_KEY, read_known_versions

ARRIVALS = "arrivals"
LINKS = "links"
_MICROS_PER_DAY = timedelta(days=1) // timedelta(microseconds=1)


def _append_run_per_batch(
    stream: DataFrame,
    output: OutputFolder,
    table: str,
    write: Callable[[DataFrame, int, str], None],
) -> DataStreamWriter:
    """Append one run per micro-batch. Runs are named by batch ID, which makes replays idempotent.

    Batch IDs are unique only within a checkpoint, so an output accepts only the first query that writes to it.
    """

    @staging_scope()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        output.claim(
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        output.commit_once(
            f"batch-{batch_id}",
            [table],
            lambda run: write(batch, batch_id, f"{run}/{table}"),
            append=True,
        )

    return stream.writeStream.foreachBatch(commit_batch)


def ingest_files(
    deliveries: DataFrame,
    output: RateOutput,
    fetcher: Fetcher | DocumentFetcher | None = None,
) -> DataStreamWriter:
    """Convert each file version once. A version is identified by its file name and content digest.

    Known versions are tracked in the committed file reports, so the stream itself is stateless. Each batch
    commits its rows and reports atomically, so replays are idempotent even if the checkpoint is lost.
    A version that failed only because of a fetch timeout is retried if it is redelivered.
    """

    @staging_scope()
    def convert_batch(batch: DataFrame, _: int) -> None:
        batch_versions = (
            with_digest(batch)
            .groupBy(VERSION_KEY)
            .agg(F.min("file_id").alias("file_id"))
        )
        new_versions = stage(
            batch_versions.join(read_known_versions(output), VERSION_KEY, "left_anti"),
            "versions",
        )
        if output.paths(FILES) and new_versions.isEmpty():
            return
        convert_tables(
            batch.join(new_versions.drop("file_name"), "file_id"),
            output,
            fetcher,
            append=True,
        )

    return deliveries.writeStream.foreachBatch(convert_batch)


def intake_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = "document_id long, intake_date date, intake_hour int, n_items long, n_empty_items long, n_rate_rows long"
    return KeyedTable(
        spark, root, schema, ["document_id", "intake_date", "intake_hour"]
    )


def count_intake(items: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Maintain counts per document and hour received. The state store holds one row per document and hour."""
    counts = (
        items.withColumn("n_rows", item_row_count())
        .withColumns(
            {"intake_date": to_date("received_at"), "intake_hour": hour("received_at")}
        )
        .groupBy(table.keys)
        .agg(
            count("*").alias("n_items"),
            count_if(col("n_rows") == 0).alias("n_empty_items"),
            F.sum("n_rows").alias("n_rate_rows"),
        )
    )

    @staging_scope()
    def upsert_batch(updates: DataFrame, _: int) -> None:
        table.upsert(stage(updates, "intake"))

    return counts.writeStream.outputMode("update").foreachBatch(upsert_batch)


def match_items(
    items: DataFrame, directory: DataFrame, billing_code: str, output: OutputFolder
) -> DataStreamWriter:
    """Join one billing code's rates to a static, staged provider directory and append each match exactly once."""

    def write_batch(rates: DataFrame, _: int, path: str) -> None:
        join_directory(stage(rates, "rates"), directory, "document_id").write.parquet(
            path
        )

    code_rates = rate_rows(items, "document_id").filter(
        col("billing_code") == billing_code
    )
    return _append_run_per_batch(code_rates, output, MATCHES_PATH, write_batch)


def current_rates_table(spark: SparkSession, root: str) -> KeyedTable:
    schema = (
        "payer_name string, plan_name string, billing_code string, document_id long, edition_date date, "
        "n_rows long, min_rate double, mean_rate double, max_rate double"
    )
    return KeyedTable(spark, root, schema, [*PLAN_KEY, "billing_code"])


def track_current_rates(
    rates: DataFrame, documents: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Maintain the latest rate statistics per plan and billing code.

    The stream keeps running aggregates per document and code. A stored row is replaced only by a newer document
    or by a more complete aggregate of the same one, so late editions and replayed batches are safe.
    """
    rate_stats = (
        filter_dollar_prices(rates)
        .groupBy("document_id", "billing_code")
        .agg(
            count("*").alias("n_rows"),
            F.min("negotiated_rate").alias("min_rate"),
            avg("negotiated_rate").alias("mean_rate"),
            F.max("negotiated_rate").alias("max_rate"),
        )
    )

    @staging_scope()
    def upsert_batch(updates: DataFrame, _: int) -> None:
        incoming = (
            stage(updates, "totals")
            .join(documents, "document_id")
            .select(table.schema.names)
        )
        candidates = incoming.unionByName(
            table.read().join(incoming, table.keys, "left_semi")
        )
        latest = top_n_per_key(
            candidates,
            table.keys,
            [desc("edition_date"), desc("document_id"), desc("n_rows")],
        )
        table.upsert(stage(latest, "newest"))

    return rate_stats.writeStream.outputMode("update").foreachBatch(upsert_batch)


def count_citations(items: DataFrame) -> DataFrame:
    """Count each item's references per group ID. Run-length encoding the sorted IDs avoids streaming state."""
    references = flatten(array_compact("negotiated_rates.provider_references"))
    sorted_ids = sort_array(transform(references, lambda x: null_to_zero(x)))
    ids = col("ids")
    run_ends = array_compact(
        transform(ids, lambda x, i: when(~x.eqNullSafe(get(ids, i + 1)), i))
    )
    group_counts = transform(
        "ends",
        lambda end, i: struct(
            get(ids, end).alias("provider_group_id"),
            (end - coalesce(get("ends", i - 1), lit(-1)))
            .cast("long")
            .alias("n_citations"),
        ),
    )
    return (
        items.select(
            "item_id",
            "document_id",
            "received_at",
            evaluate_once(sorted_ids).alias("ids"),
        )
        .withColumn("ends", evaluate_once(run_ends))
        .select("item_id", "document_id", "received_at", inline(group_counts))
    )


def read_arrivals_within_gap(
    batch: DataFrame, arrivals_dir: str, gap: int
) -> DataFrame:
    """Read the daily arrival partitions within ``gap`` microseconds of any batch row, without listing the others."""
    spark, time = batch.sparkSession, col("time")
    days = batch.select(
        explode(
            sequence(
                floor((time - gap) / _MICROS_PER_DAY),
                floor((time + gap) / _MICROS_PER_DAY),
            )
        )
    ).distinct()
    paths = [
        path
        for (day,) in days.collect()
        if exists(spark, path := f"{arrivals_dir}/day={day}")
    ]
    return spark.read.schema(batch.schema).parquet(*paths) if paths else batch.limit(0)


def link_citations(
    items: DataFrame,
    entries: DataFrame,
    output: OutputFolder,
    max_gap: timedelta = timedelta(hours=48),
) -> DataStreamWriter:
    """Append a link when an item and an entry it references have both arrived within ``max_gap`` of each other.

    The stream is stateless. Each batch writes its IDs partitioned by day received and is joined to earlier
    arrivals, reading only the nearby day partitions. No link is lost, however late a row arrives.
    """
    gap_micros = max_gap // timedelta(microseconds=1)
    time = col("time")
    arrivals_dir = f"{output.root}/{ARRIVALS}"
    normalized_entries = entries.withColumn(
        "provider_group_id", null_to_zero("provider_group_id")
    )
    arrivals = (
        count_citations(items)
        .unionByName(
            normalized_entries.select("entry_id", *GROUP_KEY, "received_at"),
            allowMissingColumns=True,
        )
        .withColumn(
            "time",
            unix_micros(
                concat(col("received_at").cast("string"), lit("Z")).cast("timestamp")
            ),
        )
        .drop("received_at")
    )

    def write_links(incoming: DataFrame, batch_id: int, path: str) -> None:
        # Deduplicate, because a batch replayed after a restart writes its IDs twice.
        stored = read_arrivals_within_gap(incoming, arrivals_dir, gap_micros).filter(
            col("batch") < batch_id
        )
        previous = stage(
            stored.join(incoming, GROUP_KEY, "left_semi").distinct(), "earlier-arrivals"
        )
        # Join new items to all entries, and earlier items to new entries only.
        item_side = incoming.withColumn("is_new_item", lit(True)).unionByName(
            previous.withColumn("is_new_item", lit(False))
        )
        entry_side = incoming.withColumn("is_new_item", explode(lit([True, False])))
        entry_side = entry_side.unionByName(
            previous.withColumn("is_new_item", lit(True))
        )
        join_keys = [*GROUP_KEY, "is_new_item"]
        pairs = skew_join(
            item_side.dropna(subset="item_id").drop("entry_id"),
            entry_side.dropna(subset="entry_id").select(
                *join_keys, "entry_id", time.alias("entry_time")
            ),
            join_keys,
        )
        links = pairs.filter(F.abs(time - col("entry_time")) <= gap_micros)
        links.select("item_id", "entry_id", *GROUP_KEY, "n_citations").write.parquet(
            path
        )

    def write_batch(batch: DataFrame, batch_id: int, path: str) -> None:
        incoming = stage(
            batch.withColumn("batch", lit(batch_id).cast("long")), "arrivals"
        )
        writer = (
            incoming.withColumn("day", floor(time / _MICROS_PER_DAY))
            .hint("rebalance", "day")
            .write.partitionBy("day")
        )
        run_together(
            incoming.sparkSession,
            partial(writer.mode("append").parquet, arrivals_dir),
            partial(write_links, incoming, batch_id, path),
        )

    return _append_run_per_batch(arrivals, output, LINKS, write_batch)
