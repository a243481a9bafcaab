"""Read gzipped rate documents into DataFrames of JSON elements.

A *files* table has a ``file_id`` and either the gzipped ``content`` or a ``path`` to stream it from.
Gzip is not splittable, so each file is decompressed by a single task. Its elements are then repartitioned by
position, so downstream processing of even the largest document runs across the whole cluster.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    expr,
    lit,
    nullif,
    row_number,
    sha2,
    struct,
    substring_index,
    timestamp_add,
    udf,
    unix_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from ratelake.functions.evaluation import evaluate_once
from ratelake.functions.strict_json import is_well_typed, parse_with_schema, typed_value
from ratelake.schemas import ENTRY_SCHEMA, ENTRY_SECTION, ITEM_SCHEMA, ITEM_SECTION
from ratelake.session import default_setting
from ratelake.sources import cutter
from ratelake.sources.listing import count_tasks, require_files
from ratelake.storage import spread, stage
from ratelake.task_files import compute_file_digest

cloudpickle.register_pickle_by_value(cutter)

# Rejection reasons for files that do not contain exactly one complete JSON object.
UNREADABLE_REASONS = ("bad_gzip", "bad_json", "root_not_object")
_COMPRESSED_BYTES_PER_TASK = 4 << 20
_BYTES_PER_BATCH = 1 << 20


def _to_files_table(listing: DataFrame) -> DataFrame:
    """Build a files table. Until its content is read, a file is identified by path, size and modification time."""
    return listing.select(
        xxhash64("path", "size", "modified_ms").alias("file_id"),
        substring_index("path", "/", -1).alias("file_name"),
        timestamp_add(
            "MILLISECOND", "modified_ms", expr("TIMESTAMP_NTZ '1970-01-01'")
        ).alias("received_at"),
        "path",
    )


def list_documents(spark: SparkSession, inputs: list[str]) -> DataFrame:
    """Expand paths, directories or globs into a files table, with a task for each large file.

    ``file_id`` is derived from the content ``digest``, so copying, moving or renaming a file changes no output row.
    Duplicate inputs are numbered and kept as separate deliveries.
    """
    listing = require_files(spark, inputs)
    n_tasks = count_tasks(listing, _COMPRESSED_BYTES_PER_TASK)
    copy_no = row_number().over(Window.partitionBy("digest").orderBy("path"))
    files = with_digest(_to_files_table(listing.repartition(n_tasks))).withColumn(
        "file_id", xxhash64("digest", copy_no)
    )
    return stage(files, "files").repartition(n_tasks)


def stream_documents(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream the files arriving in a directory. Rows hold paths rather than content, so file size is unlimited."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    file_stream = spark.readStream.format("binaryFile").schema(schema).load(landing_dir)
    listing = file_stream.select("path", "length", unix_millis("modificationTime"))
    return _to_files_table(listing.toDF("path", "size", "modified_ms"))


def with_digest(files: DataFrame) -> DataFrame:
    """Add each file's content ``digest``, unless the column already exists."""
    if "digest" in files.columns:
        return files
    if "content" in files.columns:
        return files.withColumn("digest", sha2("content", 256))
    return files.withColumn("digest", udf(compute_file_digest, useArrow=True)("path"))


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the Arrow batch size so a Python worker receives a few files at a time rather than thousands."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", _BYTES_PER_BATCH
    )


def split_files(
    files: DataFrame, cut: cutter.Splitter = cutter.split_sections
) -> DataFrame:
    """Return one row of raw JSON per element, plus one metadata (``outline``) row per file with a null section."""
    sources = files.select(
        "file_id", "content" if "content" in files.columns else "path"
    )
    return spread(sources).mapInArrow(
        partial(cutter.cut_batches, cut=cut), from_arrow_schema(cutter.SHARD_SCHEMA)
    )


def split_elements(
    elements: DataFrame, numbered: bool, max_depth: int | None
) -> DataFrame:
    """Flatten each ``element`` to one row per JSON value, with its path in ``steps``. Containers are emitted empty."""
    schema = StructType(
        [
            *elements.drop("element").schema,
            *StructType.fromDDL("element string, steps array<string>"),
        ]
    )
    return elements.mapInArrow(
        partial(cutter.split_batches, numbered=numbered, max_depth=max_depth), schema
    )


def get_file_metadata(shards: DataFrame) -> DataFrame:
    return shards.where(col("section").isNull()).select("file_id", "outline.*")


def get_unreadable_files(shards: DataFrame) -> DataFrame:
    return (
        get_file_metadata(shards)
        .where(col("defect").isin(*UNREADABLE_REASONS))
        .select("file_id", col("defect").alias("reason"))
    )


def get_readable_elements(shards: DataFrame) -> DataFrame:
    """Return the elements of fully readable files. Partially readable files are excluded entirely."""
    elements = shards.where(col("section").isNotNull()).drop("outline")
    return elements.join(get_unreadable_files(shards), "file_id", "left_anti")


def parse_elements(
    shards: DataFrame, item_schema: StructType = ITEM_SCHEMA
) -> DataFrame:
    """Fully validate each element and parse it as an ``entry`` or ``item``. Only ``mistyped`` rows keep raw JSON."""
    is_entry = col("section") == ENTRY_SECTION
    is_item = col("section") == ITEM_SECTION
    text = nullif(col("element"), lit("null"))
    matches_schema = when(
        is_entry, is_well_typed("element", "entry", ENTRY_SCHEMA)
    ).otherwise(is_well_typed("element", "item", ITEM_SCHEMA))
    return (
        shards.repartition("file_id", "pos")
        .withColumn("entry", parse_with_schema(when(is_entry, text), ENTRY_SCHEMA))
        .withColumn("item", parse_with_schema(when(is_item, text), ITEM_SCHEMA))
        .withColumn("mistyped", evaluate_once(~matches_schema))
        .withColumns(
            {
                "entry": when(is_entry, typed_value("entry", ENTRY_SCHEMA)),
                "item": when(is_item, typed_value("item", item_schema)),
                "element": when(col("mistyped"), col("element")),
            }
        )
    )


def validate_files(elements: DataFrame) -> DataFrame:
    """Return each parsed file's ``ok`` flag, rejection ``reason``, first mistyped element and accepted item count.

    File-level errors take precedence over type mismatches, and entries are ordered before items.
    """
    reason = coalesce(F.max("outline.defect"), when(bool_or("mistyped"), "wrong_type"))
    first_mistyped = F.min(
        when(col("mistyped"), struct(col("section") == ITEM_SECTION, "section", "pos"))
    )
    return (
        elements.where(col("section").isNull() | col("mistyped"))
        .groupBy("file_id")
        .agg(
            reason.isNull().alias("ok"),
            reason.alias("reason"),
            first_mistyped["section"].alias("bad_section"),
            first_mistyped["pos"].alias("bad_pos"),
            when(reason.isNull(), F.max("outline.n_items"))
            .otherwise(0)
            .alias("n_items"),
        )
    )


@dataclass(frozen=True)
class Documents:
    """Files that have been decompressed and parsed once. Entries and items come from accepted files only."""

    elements: DataFrame
    refusals: DataFrame | None = None

    def refusing(self, files: DataFrame, reason: str) -> "Documents":
        """Return a copy that rejects the given ``files`` with ``reason``, even though they are well-formed."""
        metadata = struct(lit(reason).alias("defect")).alias("outline")
        return Documents(self.elements, files.select("file_id", metadata))

    @cached_property
    def verdicts(self) -> DataFrame:
        validation_input = self.elements
        if self.refusals is not None:
            validation_input = validation_input.unionByName(
                self.refusals, allowMissingColumns=True
            )
        return stage(validate_files(validation_input), "verdicts")

    @property
    def rejected(self) -> DataFrame:
        return self.verdicts.where(~col("ok")).select("file_id", "reason")

    @property
    def entries(self) -> DataFrame:
        return self._accepted(ENTRY_SECTION).select(
            "file_id", col("pos").alias("entry_id"), "entry.*"
        )

    @property
    def items(self) -> DataFrame:
        return self._accepted(ITEM_SECTION).select("file_id", "pos", "item.*")

    def _accepted(self, section: str) -> DataFrame:
        return self.elements.where(col("section") == section).join(
            self.rejected, "file_id", "left_anti"
        )


def read_documents(
    files: DataFrame,
    *,
    entries: bool = True,
    items: StructType | None = ITEM_SCHEMA,
    billing_code: str | None = None
) -> Documents:
    """Validate every element, but stage only the data the job needs.

    ``entries`` toggles entries, ``items`` selects item fields (None drops items), and ``billing_code`` filters items.
    """
    item_filter = lit(items is not None)
    if billing_code is not None:
        item_filter &= coalesce("item.billing_code", lit("")) == billing_code
    section = col("section")
    element_filter = (
        when(section == ENTRY_SECTION, entries)
        .when(section == ITEM_SECTION, item_filter)
        .otherwise(True)
    )
    elements = parse_elements(split_files(files), items or ITEM_SCHEMA)
    with limit_arrow_batch_size(files.sparkSession):
        return Documents(
            stage(elements.where(element_filter | col("mistyped")), "elements")
        )


def catalog_files(files: DataFrame) -> DataFrame:
    """Return each readable file's publisher, plan, date and size. ``copy_of`` links duplicates to the lowest ID."""
    digests = stage(with_digest(files).select("file_id", "digest"), "digests")
    originals = stage(
        digests.groupBy("digest").agg(F.min("file_id").alias("original")), "originals"
    )
    duplicate_lookup = digests.join(originals, "digest").select(
        "file_id", nullif("original", "file_id").alias("copy_of")
    )
    readable_files = get_file_metadata(
        split_files(files, cutter.scan_metadata_only)
    ).where(col("defect").isNull() | ~col("defect").isin(*UNREADABLE_REASONS))
    return readable_files.drop("defect", "misfits").join(duplicate_lookup, "file_id")
