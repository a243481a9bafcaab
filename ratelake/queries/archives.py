"""Jobs over archived CSV files: registry extracts (``registry_files``) and historical runs (``run_csv_files``)."""

from pyspark.sql import DataFrame, SparkSession

from ratelake.plans import loading
from ratelake.plans.incremental import StoredRegistry
from ratelake.sources import csv_files
from ratelake.sources.tables import load_table
from ratelake.storage import scratch_dir

# Default billing code for jobs that filter on a single code.
DEFAULT_CODE = "0002M"


def scan_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine columns used for matching from each extract, regardless of column order and quoting."""
    return loading.load_registry_extracts(
        load_table(spark, data_dir, "registry_files"), scratch_dir(spark, "registry")
    )


def scan_provider_groups_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider rows from all historical runs."""
    return csv_files.parse_provider_files(load_table(spark, data_dir, "run_csv_files"))


def scan_rates_for_code(
    spark: SparkSession, data_dir: str, billing_code: str = DEFAULT_CODE
) -> DataFrame:
    """Return the rate rows for one billing code from all historical runs."""
    return csv_files.parse_rates_for_code(
        load_table(spark, data_dir, "run_csv_files"), billing_code
    )


def import_rate_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all historical rate files into one typed table and count loaded and malformed lines per file."""
    return loading.import_rate_files(
        load_table(spark, data_dir, "run_csv_files"), scratch_dir(spark, "imported")
    )


def upsert_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all newer extracts into the provider registry and return the result."""
    registry = StoredRegistry(spark, scratch_dir(spark, "registry"))
    registry.load(load_table(spark, data_dir, "provider_registry"))
    registry.merge(load_table(spark, data_dir, "registry_files"))
    return registry.read()
