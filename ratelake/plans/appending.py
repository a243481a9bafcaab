"""Incrementally append to a folder of plain CSV files: one provider file and one rate file per billing code.

Writes across files are not atomic and tasks may be retried, so each run first writes a write-ahead log of the data and
offset for each file. Replaying the log is idempotent: it writes the same bytes at the same offsets.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from ratelake.functions.hashing import fingerprint
from ratelake.plans.conversion import (
    FILES,
    NAMED_FILE_REPORTS,
    RENAMED_CODES,
    RUNS,
    Conversion,
)
from ratelake.plans.publishing import (
    to_csv_fragments,
    get_rate_file_name_for_code,
    rate_file_name,
    find_renamed_codes,
)
from ratelake.schemas import PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA, WHOLE
from ratelake.session import run_together
from ratelake.sinks import named_files
from ratelake.sinks.commits import OutputFolder
from ratelake.sinks.formats import csv_header, write_parquet
from ratelake.sources.csv_files import PROVIDER_FILE, RATE_FOLDER
from ratelake.sources.csv_records import read_records
from ratelake.sources.deadlines import DocumentFetcher
from ratelake.sources.documents import with_digest
from ratelake.sources.listing import find_files
from ratelake.sources.remote import Fetcher
from ratelake.storage import (
    create_text,
    exists,
    qualify_path,
    read_text,
    rename,
    stage,
    staging_scope,
    temporary_dir,
)

_ADDITIONS_FILE = "additions.txt"
_PROVIDER_RECORD, _RATE_RECORD = (
    StructType(list(schema)).add("file_id", WHOLE)
    for schema in (PROVIDER_ROW_SCHEMA, RATE_ROW_SCHEMA)
)


class AppendableCsvFiles:
    """``provider_references/provider_groups.csv`` and ``in_network/in_network_<code>.csv``, with ``file_id`` last.

    Each has one header and standard quoting, and its earlier bytes never change. ``runs`` holds the runs' reports.
    One run at a time may work on a folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_name_bytes: int = named_files.MAX_NAME_BYTES,
    ):
        self.spark = spark
        self.root = qualify_path(spark, output_dir)
        self.max_name_bytes = max_name_bytes
        self.runs = OutputFolder(spark, f"{self.root}/{RUNS}")

    @property
    def provider_file(self) -> str:
        return f"{self.root}/{PROVIDER_FILE}"

    def rate_file(self, billing_code: str) -> str:
        return f"{self.root}/{RATE_FOLDER}{get_rate_file_name_for_code(self.spark, billing_code, self.max_name_bytes)}"

    def is_unfinished(self) -> bool:
        """Return whether a run has started appending but not committed, so some files may be missing its rows."""
        return exists(self.spark, self._next_run())

    @staging_scope()
    def append(
        self,
        files: DataFrame,
        fetcher: Fetcher | DocumentFetcher | None = None,
        **rate_filters: bool,
    ) -> None:
        """Append the rows of the accepted ``files`` in one run, without deduplicating against earlier runs.

        An interrupted append is completed first. If it had the same input files, nothing more is appended.
        """
        if exists(self.spark, interrupted_run_dir := self._next_run()):
            self._apply(interrupted_run_dir)
            inputs = self.spark.read.parquet(
                f"{interrupted_run_dir}/{FILES}"
            ), with_digest(files)
            if len({fingerprint(df.select("file_id", "digest")) for df in inputs}) == 1:
                return
        conversion = Conversion(files, fetcher, **rate_filters)
        run_dir = self._next_run()
        codes = stage(conversion.rates.select("billing_code").distinct(), "codes")
        additions = self._additions(conversion, codes)
        with temporary_dir(self.spark, self.runs.root, keep_on_error=True) as wal_dir:
            with temporary_dir(self.spark, self.runs.root) as staging_dir:
                run_together(
                    self.spark,
                    partial(write_parquet, additions, f"{wal_dir}/chunks"),
                    partial(conversion.write, staging_dir, conversion.reports),
                    partial(
                        write_parquet,
                        find_renamed_codes(codes, self.max_name_bytes),
                        f"{staging_dir}/{RENAMED_CODES}",
                    ),
                )
                create_text(
                    self.spark,
                    f"{staging_dir}/{_ADDITIONS_FILE}",
                    f"{wal_dir.rpartition('/')[2]}/chunks",
                )
                rename(self.spark, staging_dir, run_dir)
            self._apply(run_dir)

    def contents(self) -> DataFrame:
        """Return each file's relative ``path`` with its current row count, source file count and maximum rate."""
        inputs = explode(lit([self.provider_file, f"{self.root}/{RATE_FOLDER}"])).alias(
            "input"
        )
        files = find_files(self.spark.range(1).select(inputs))
        files = files.withColumn("file_id", substring_index("path", "/", -2))
        column_mapping = {"source": "file_id", "amount": "negotiated_rate"}
        records = read_records(files, column_mapping, optional=["amount"]).rows
        files_and_records = files.select("file_id").unionByName(
            records, allowMissingColumns=True
        )
        return files_and_records.groupBy(col("file_id").alias("path")).agg(
            count("source").alias("n_rows"),
            count_distinct("source").alias("n_source_files"),
            F.max(col("amount").cast("double")).alias("max_rate"),
        )

    def _next_run(self) -> str:
        return f"{self.runs.root}/run-{len(self.runs.paths(FILES)) + 1:06d}"

    def _additions(self, conversion: Conversion, codes: DataFrame) -> DataFrame:
        rate_file = concat(lit(RATE_FOLDER), rate_file_name(self.max_name_bytes))
        provider_header = self.spark.range(1).select(
            lit(PROVIDER_FILE), csv_header(_PROVIDER_RECORD)
        )
        headers = (
            codes.select(rate_file, csv_header(_RATE_RECORD))
            .union(provider_header)
            .toDF("name", "text")
        )
        rate_fragments = to_csv_fragments(conversion.rates, rate_file, _RATE_RECORD)
        provider_fragments = to_csv_fragments(
            conversion.providers, lit(PROVIDER_FILE), _PROVIDER_RECORD
        )
        return named_files.plan_appends(
            headers, rate_fragments.union(provider_fragments), self.root
        )

    def _apply(self, run_dir: str) -> None:
        additions = self.spark.read.parquet(
            f"{self.runs.root}/{read_text(self.spark, f'{run_dir}/{_ADDITIONS_FILE}')}"
        )
        named_files.apply_additions(additions, self.root)
        self.runs.commit(run_dir, NAMED_FILE_REPORTS, append=True)
