"""Fetch provider groups that a document references by URL.

A *fetcher* maps a DataFrame of distinct ``location`` values to one response each: ``http_status``,
``elapsed_ms`` and ``body``. Responses come from live HTTP requests or from a recording.
"""

import time
from collections.abc import Callable
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, when
from pyspark.sql.pandas.types import from_arrow_schema

from ratelake.functions.strict_json import (
    is_single_json_object,
    is_well_typed,
    parse_with_schema,
    typed_value,
)
from ratelake.schemas import ENTRY_SCHEMA
from ratelake.sources import http
from ratelake.storage import stage

cloudpickle.register_pickle_by_value(http)

# Fetch limits: cluster-wide concurrent requests, per-request timeout and overall timeout.
MAX_IN_FLIGHT = 200
REQUEST_TIMEOUT_S = 30
OVERALL_TIMEOUT_S = 600

Fetcher = Callable[[DataFrame], DataFrame]


def recorded_fetcher(responses: DataFrame) -> Fetcher:
    """Return a fetcher backed by recorded responses. A location with no matching row is treated as unreachable."""
    return lambda locations: locations.join(responses, "location", "left")


def live_fetcher(
    get: http.HttpGetter = http.http_get,
    max_in_flight: int = MAX_IN_FLIGHT,
    overall_timeout_s: float = OVERALL_TIMEOUT_S,
) -> Fetcher:
    """Return a fetcher that sends HTTP requests from the executors, using at most ``max_in_flight`` threads in total.

    The overall timeout starts when the fetcher is called, so the locations should already be materialized.
    """

    def fetch(locations: DataFrame) -> DataFrame:
        n_tasks = min(
            locations.sparkSession.sparkContext.defaultParallelism, max_in_flight
        )
        fetch_fn = partial(
            http.fetch_batches,
            get=get,
            n_threads=max_in_flight // n_tasks,
            timeout_s=REQUEST_TIMEOUT_S,
            deadline=time.time() + overall_timeout_s,
        )
        return locations.repartition(n_tasks, "location").mapInArrow(
            fetch_fn, from_arrow_schema(http.RESPONSE_SCHEMA)
        )

    return fetch


def is_remote() -> Column:
    """Return whether an entry references a URL, in which case its inline groups are ignored."""
    return col("location").isNotNull() & (col("location") != "")


def classify_responses(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` plus the ``location``, ``outcome`` and ``provider_groups`` of each response."""
    outcome = (
        when(col("http_status").isNull(), "unreachable")
        .when(col("elapsed_ms") > 1000 * REQUEST_TIMEOUT_S, "timeout")
        .when(col("http_status") != 200, "bad_status")
        .when(
            is_single_json_object("body")
            & is_well_typed("body", "payload", ENTRY_SCHEMA),
            "ok",
        )
        .otherwise("bad_body")
    )
    groups = when(
        col("outcome") == "ok", typed_value("payload", ENTRY_SCHEMA)["provider_groups"]
    )
    classified = responses.withColumn(
        "payload", parse_with_schema(col("body"), ENTRY_SCHEMA)
    ).withColumn("outcome", outcome)
    return classified.select(
        *passthrough_cols, "location", "outcome", groups.alias("provider_groups")
    )


def fetch_responses(entries: DataFrame, fetcher: Fetcher) -> DataFrame:
    """Fetch each location once and return its ``outcome``, ``provider_groups`` and reference count (``n_entries``).

    Responses are staged, so downstream steps see consistent results and never repeat a request.
    """
    ref_counts = stage(
        entries.where(is_remote())
        .groupBy("location")
        .agg(count("*").alias("n_entries")),
        "citations",
    )
    return stage(
        classify_responses(fetcher(ref_counts.select("location"))).join(
            ref_counts, "location"
        ),
        "answers",
    )
