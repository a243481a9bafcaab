"""Build the provider table for multiple documents, with a per-document timeout for resolving remote references."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if

from ratelake.operators.providers import (
    get_failed_fetches,
    build_provider_rows,
    resolve_references,
)
from ratelake.plans.conversion import FAILED_FETCHES
from ratelake.session import run_together
from ratelake.sinks.commits import OutputFolder
from ratelake.sinks.formats import write_parquet
from ratelake.sources.deadlines import DocumentFetcher
from ratelake.sources.remote import is_remote
from ratelake.storage import staging_scope

PROVIDERS_PATH = "providers"
TIMINGS_PATH = "reports/clocks"


@staging_scope()
def resolve_with_timeout(
    entries: DataFrame, fetcher: DocumentFetcher, scope: str, output: OutputFolder
) -> None:
    """Commit provider rows and failed fetches for documents that finish in time, and timings for all documents.

    A ``timed_out`` document produces no provider rows, even from its local entries, and does not block other documents.
    """
    responses, timings = fetcher.fetch(entries, scope)
    completed_entries = entries.join(timings.filter("timed_out"), scope, "left_anti")
    remote_counts = entries.groupBy(scope).agg(count_if(is_remote()).alias("n_remote"))
    tables = {
        PROVIDERS_PATH: build_provider_rows(
            resolve_references(completed_entries, responses, scope), scope
        ),
        FAILED_FETCHES: get_failed_fetches(completed_entries, responses, scope),
        TIMINGS_PATH: remote_counts.join(timings, scope, "left").fillna(
            {"finish_ms": 0, "timed_out": False}
        ),
    }
    run_dir = output.begin()
    run_together(
        output.spark,
        *[
            partial(write_parquet, df, f"{run_dir}/{table}")
            for table, df in tables.items()
        ],
    )
    output.commit(run_dir, tables)
