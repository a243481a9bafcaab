"""Jobs that load raw inputs into tables and quarantine invalid data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ratelake.functions.text import null_to_zero
from ratelake.operators.counting import with_row_counts
from ratelake.operators.grouping import deduplicate_rows
from ratelake.operators.rates import item_row_count
from ratelake.schemas import ENTRY_SECTION, ITEM_SECTION, RATE_ROW_SCHEMA
from ratelake.sinks.formats import write_partitioned_by_code
from ratelake.sources import csv_files, documents
from ratelake.storage import store


def shard_documents(files: DataFrame, output_dir: str) -> DataFrame:
    """Write the raw text of each array element, and list files that cannot be split in ``unreadable``.

    The text is written in a single pass during splitting. Corruption is only reported at the end of a file, so use
    :func:`read_shards` to exclude the elements of unreadable files.
    """
    with documents.limit_arrow_batch_size(files.sparkSession):
        shards = store(documents.split_files(files), f"{output_dir}/shards")
    documents.get_unreadable_files(shards).write.parquet(f"{output_dir}/unreadable")
    return read_shards(files.sparkSession, output_dir)


def read_shards(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the stored elements, excluding those from unreadable files."""
    elements = (
        spark.read.parquet(f"{output_dir}/shards")
        .filter(col("section").isNotNull())
        .drop("outline")
    )
    return elements.join(
        spark.read.parquet(f"{output_dir}/unreadable"), "file_id", "left_anti"
    )


def load_with_quarantine(files: DataFrame, output_dir: str) -> DataFrame:
    """Write valid ``entries`` and ``items``, route type mismatches to ``quarantine``, and count both per section."""
    elements = documents.get_readable_elements(documents.read_documents(files).elements)
    element_key = ["file_id", "section", "pos"]
    valid_elements = elements.filter(~col("mistyped"))
    entries = store(
        valid_elements.filter(col("section") == ENTRY_SECTION).select(
            *element_key, "entry.*"
        ),
        f"{output_dir}/entries",
    )
    items = store(
        valid_elements.filter(col("section") == ITEM_SECTION).select(
            *element_key, "item.*"
        ),
        f"{output_dir}/items",
    )
    invalid_elements = store(
        elements.filter("mistyped").select(*element_key, "element"),
        f"{output_dir}/quarantine",
    )
    return (
        items.select("file_id", "section", item_row_count().alias("n_rows"))
        .unionByName(entries.select("file_id", "section"), allowMissingColumns=True)
        .unionByName(
            invalid_elements.select("file_id", "section", col("pos").alias("bad_pos")),
            allowMissingColumns=True,
        )
        .groupBy("file_id", "section")
        .agg(
            count_if(col("bad_pos").isNull()).alias("n_good"),
            count("bad_pos").alias("n_bad"),
            F.min("bad_pos").alias("first_bad_pos"),
            null_to_zero(F.sum("n_rows")).alias("n_rate_rows"),
        )
    )


def load_registry_extracts(extracts: DataFrame, report_dir: str) -> DataFrame:
    """The records of all complete extracts. Incomplete ones are listed in ``incomplete_extracts``."""
    csv_files.incomplete_extracts(extracts).write.mode("append").parquet(
        f"{report_dir}/incomplete_extracts"
    )
    return csv_files.parse_registry_extracts(extracts)


def import_rate_files(run_files: DataFrame, output_dir: str) -> DataFrame:
    """Load per-code CSV files into a typed ``rates`` table and a ``quarantine``, and return line counts per file."""
    rate_files = run_files.filter(col("file_path").startswith(csv_files.RATE_FOLDER))
    lines = csv_files.parse_rate_lines(rate_files)
    is_loaded = col("line_class") == "loaded"
    loaded_rates = write_partitioned_by_code(
        lines.filter(is_loaded).select("file_id", "run_id", *RATE_ROW_SCHEMA.names),
        f"{output_dir}/rates",
    )
    invalid_lines = store(
        lines.filter(~is_loaded).select("file_id", "line_no", "line", "line_class"),
        f"{output_dir}/quarantine",
    )
    totals = loaded_rates.groupBy("file_id").agg(
        count("*").alias("n_loaded"), F.max("negotiated_rate").alias("max_rate")
    )
    file_stats = with_row_counts(
        rate_files.select("file_id", "run_id").join(totals, "file_id", "left"),
        "file_id",
        n_malformed=invalid_lines.filter(col("line_class") == "malformed"),
        n_cut=invalid_lines.filter(col("line_class") == "cut"),
    )
    return file_stats.fillna(0, ["n_loaded"]).select(
        "file_id", "run_id", "n_loaded", "n_malformed", "n_cut", "max_rate"
    )


def compact_rates(rates: DataFrame, path: str) -> DataFrame:
    """Deduplicate rate rows, write them partitioned by billing code, and count the duplicates removed."""
    group_keys = ["document_id", "billing_code"]
    deduplicated_rates = write_partitioned_by_code(deduplicate_rows(rates), path)
    return (
        rates.select(*group_keys, lit(False).alias("is_kept"))
        .union(deduplicated_rates.select(*group_keys, lit(True)))
        .groupBy(group_keys)
        .agg(
            count_if(~col("is_kept")).alias("n_before"),
            count_if("is_kept").alias("n_after"),
        )
        .withColumn("n_removed", col("n_before") - col("n_after"))
    )
