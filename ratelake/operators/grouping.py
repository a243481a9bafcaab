"""Grouping by high-cardinality keys with bounded task sizes."""

from pyspark.sql import DataFrame

from ratelake.storage import estimate_task_count


def repartition_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition by ``keys``, choosing the number of partitions from the row count. Triggers a count job.

    Spark runs a partial aggregation in the scan task. When most keys are unique, that task ends up holding its
    entire split, decompressed, in a hash table. After this repartition, grouping by the keys needs no further shuffle.
    """
    return df.repartition(estimate_task_count(df.sparkSession, df.count()), *keys)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate a large table in which most rows are already distinct."""
    return repartition_by_keys(df, df.columns).distinct()
