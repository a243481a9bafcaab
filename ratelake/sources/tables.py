"""Load input tables from Parquet and split them into batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, data_dir, name) for name in names]


def split_into_batches(
    table: DataFrame, keys: list[str], n_batches: int
) -> list[DataFrame]:
    """Assign each row to exactly one batch by hashing ``keys``. Batch order is unrelated to event time."""
    bucket = pmod(xxhash64(*keys), lit(n_batches))
    return [table.filter(bucket == batch_index) for batch_index in range(n_batches)]
