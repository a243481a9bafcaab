"""Very large documents (``provider_references``, ``in_network_items``) written out as files with predictable names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, flatten, monotonically_increasing_id

from ratelake.functions.text import size_or_zero, null_to_zero
from ratelake.operators.rates import item_row_count, rate_rows
from ratelake.plans.conversion import DEFAULT_PREFIX, under_prefix
from ratelake.plans.publishing import (
    describe_csv_files,
    publish_csv_files,
    split_by_state,
)
from ratelake.queries.elements import SCOPE, flatten_provider_groups
from ratelake.schemas import PRUNED_ITEM_SCHEMA
from ratelake.sources.documents import read_documents
from ratelake.sources.tables import load_tables
from ratelake.storage import scratch_dir, stage, staging_scope


def publish_documents(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write each document's provider file and per-code rate files to a subdirectory named after its id."""
    entries, items = load_tables(
        spark, data_dir, "provider_references", "in_network_items"
    )
    document_ids = entries.select(SCOPE).union(items.select(SCOPE))
    with staging_scope():
        publish_csv_files(
            document_ids,
            flatten_provider_groups(spark, data_dir),
            rate_rows(items, SCOPE),
            SCOPE,
            output_dir,
        )


def publish_named_files(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    prefix: str = DEFAULT_PREFIX,
) -> DataFrame:
    """Publish each document's provider file and per-code rate files, then list the files under the prefix."""
    output_dir = under_prefix(destination or scratch_dir(spark, "bucket"), prefix)
    publish_documents(spark, data_dir, output_dir)
    listing = describe_csv_files(spark, output_dir)
    return listing.select(
        "object_key",
        col("document").try_cast("long").alias(SCOPE),
        "n_rows",
        "max_rate",
    )


def split_documents_by_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split each document into one self-contained document per state, then read each back and count its records."""
    items, registry = load_tables(
        spark, data_dir, "in_network_items", "provider_registry"
    )
    providers = flatten_provider_groups(spark, data_dir)
    state_files = split_by_state(
        providers, items, registry, SCOPE, output_dir or scratch_dir(spark, "states")
    )
    files = stage(
        state_files.withColumn("file_id", monotonically_increasing_id()), "state-files"
    )
    parsed = read_documents(files, items=PRUNED_ITEM_SCHEMA)
    entry_counts = parsed.entries.select(
        "file_id", size_or_zero(flatten("provider_groups.npi")).alias("n_npis")
    )
    item_counts = parsed.items.select(
        "file_id",
        size_or_zero("negotiated_rates").alias("n_rates"),
        item_row_count().alias("n_rows"),
    )
    file_counts = (
        entry_counts.unionByName(item_counts, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            count("n_npis").alias("n_entries"),
            F.sum("n_npis").alias("n_provider_rows"),
            count("n_rates").alias("n_items"),
            null_to_zero(F.sum("n_rates")).alias("n_rates"),
            null_to_zero(F.sum("n_rows")).alias("n_rate_rows"),
        )
    )
    return files.join(file_counts, "file_id").drop("file_id", "path")
