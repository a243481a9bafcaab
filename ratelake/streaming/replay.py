"""Backfill by replaying stored tables through a streaming job."""

from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from ratelake.session import default_setting
from ratelake.sources.tables import split_into_batches


def run_available(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a streaming job from its checkpoint, process all available data, and stop."""
    writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    ).start().awaitTermination()


def default_state_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Default to one state store partition per core, unless the session already configures shuffle partitions.

    Stateful streams cannot coalesce partitions, so each of Spark's default 200 would write files in every batch.
    """
    return default_setting(
        spark, "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    )


def replay(
    tables: list[DataFrame],
    build_job: Callable[..., DataStreamWriter],
    work_dir: str,
    n_batches: int = 3,
) -> None:
    """Write all rows of ``tables`` to landing directories in unordered batches, restarting the job after each round.

    ``build_job`` receives one stream per table.
    """
    for batches in zip(
        *[split_into_batches(table, table.columns, n_batches) for table in tables]
    ):
        streams = []
        for index, batch in enumerate(batches):
            landing_dir = f"{work_dir}/landing-{index}"
            batch.write.mode("append").parquet(landing_dir)
            streams.append(
                batch.sparkSession.readStream.schema(batch.schema).parquet(landing_dir)
            )
        with default_state_partitions(tables[0].sparkSession):
            run_available(build_job(*streams), f"{work_dir}/checkpoint")
