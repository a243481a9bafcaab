"""Publish documents as files with predictable names, for consumers that do not use Spark or manifests.

``document_key`` is the name of the column that identifies a document. Its value determines the document's folder name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    concat,
    count,
    floor,
    get,
    length,
    lit,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from ratelake.functions.text import ascii_upper, null_to_zero
from ratelake.schemas import (
    ENTRY_SECTION,
    ITEM_SECTION,
    ITEM_TEXT_COLUMNS,
    PROVIDER_ROW_SCHEMA,
    RATE_ROW_SCHEMA,
)
from ratelake.session import default_setting
from ratelake.sinks import formats
from ratelake.sinks.named_files import (
    MAX_NAME_BYTES,
    file_name,
    encode_name_part,
    write_named_files,
)
from ratelake.sinks.revisions import revising
from ratelake.sources.csv_records import read_records
from ratelake.sources.line_blocks import SPLIT_BYTES
from ratelake.sources.listing import find_files, parent_path
from ratelake.storage import exists, qualify_path, stage, stage_concurrently

PROVIDER_FILE = "provider_groups.csv"
RATE_PREFIX = "in_network_"
# Elements are sorted in parallel in runs of this many consecutive IDs. Only whole sorted runs are ordered per file.
_IDS_PER_RUN = 4096
# One task serializes an item run for all states, so these runs are smaller. Very small runs would compress poorly.
_ITEMS_PER_RUN = 512
_NAMED_IN_ERROR = 20


def _document_folder(document_key: str, max_name_bytes: int = MAX_NAME_BYTES) -> Column:
    # Encode a leading dot or underscore to prevent path traversal and keep the folder from being treated as hidden.
    name = regexp_replace(
        encode_name_part(col(document_key).cast("string"), max_name_bytes - 2),
        r"\A\.",
        "%2E",
    )
    return concat(regexp_replace(name, r"\A_", "%5F"), lit("/"))


def rate_file_name(max_name_bytes: int) -> Column:
    return file_name(RATE_PREFIX, "billing_code", ".csv", max_name_bytes)


def get_rate_file_name_for_code(
    spark: SparkSession, billing_code: str, max_name_bytes: int
) -> str:
    """Evaluate :func:`rate_file_name` for a single billing code."""
    code_df = spark.range(1).select(lit(billing_code).alias("billing_code"))
    return code_df.select(rate_file_name(max_name_bytes)).first()[0]


def document_from_path(path_column: str) -> Column:
    """Extract the document identifier from the name of a published file's parent folder."""
    return url_decode(substring_index(parent_path(path_column), "/", -1))


def list_published_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """List every document's files matching the glob ``name``, with the path as ``file_id`` for the CSV readers."""
    root_df = spark.range(1).select(lit(qualify_path(spark, folder)).alias("input"))
    return (
        find_files(root_df, glob=f"*/{name}")
        .drop("input")
        .withColumn("file_id", col("path"))
    )


def find_renamed_codes(codes: DataFrame, max_name_bytes: int) -> DataFrame:
    """Return the rows whose ``billing_code`` exceeds the file name length limit, with their shortened ``file_name``."""
    return codes.withColumn("file_name", rate_file_name(max_name_bytes)).filter(
        col("file_name").contains("~")
    )


def to_csv_fragments(df: DataFrame, name: Column, schema: StructType) -> DataFrame:
    """Serialize rows as the CSV lines that follow the header of file ``name``. Rates use six decimal places."""
    if "negotiated_rate" in schema.names:
        df = df.withColumn(
            "negotiated_rate", formats.format_six_decimals(col("negotiated_rate"))
        )
    return df.select(
        name.alias("name"),
        lit(1).alias("section"),
        formats.csv_line(schema).alias("text"),
    )


def publish_csv_files(
    documents: DataFrame,
    providers: DataFrame,
    rates: DataFrame,
    document_key: str,
    folder: str,
    max_name_bytes: int = MAX_NAME_BYTES,
) -> DataFrame:
    """Write ``provider_groups.csv`` for each of ``documents``, and ``in_network_<code>.csv`` for each code with rates.

    Codes are percent-encoded. Each file has one header and standard quoting, and replaces one of the same name.
    ``max_name_bytes`` is the destination's limit on a name; the :func:`renamed_codes` that pass it are returned.

    Nothing is written if a document's folder holds a code file that would not be replaced. Its group ids would be
    read against the new provider file, and give prices to the wrong providers. For the same reason each folder is
    marked as unfinished while it is written, and matching refuses it until a publication has run to its end.
    """
    document_dir = _document_folder(document_key, max_name_bytes)
    provider_file = concat(document_dir, lit(PROVIDER_FILE))
    rate_file = concat(document_dir, rate_file_name(max_name_bytes))
    documents, codes = stage_concurrently(
        documents=documents.select(document_key).distinct(),
        codes=rates.select(document_key, "billing_code").distinct(),
    )
    _check_no_stale_files(
        documents.select(document_dir.alias("name")),
        codes.select(rate_file.alias("name")),
        folder,
    )
    fragments = (
        to_csv_fragments(providers, provider_file, PROVIDER_ROW_SCHEMA)
        .union(to_csv_fragments(rates, rate_file, RATE_ROW_SCHEMA))
        .union(
            documents.select(
                provider_file, lit(0), formats.csv_header(PROVIDER_ROW_SCHEMA)
            )
        )
        .union(codes.select(rate_file, lit(0), formats.csv_header(RATE_ROW_SCHEMA)))
    )
    destination = lit(f"{qualify_path(documents.sparkSession, folder)}/")
    with revising(
        documents.select(parent_path(concat(destination, document_dir)).alias("folder"))
    ):
        write_named_files(fragments, folder)
    return find_renamed_codes(codes, max_name_bytes)


def _check_no_stale_files(
    folders: DataFrame, new_files: DataFrame, destination: str
) -> None:
    spark = folders.sparkSession
    if not exists(spark, destination):
        return
    path = concat(lit(f"{qualify_path(spark, destination)}/"), "name")
    existing_files = find_files(folders.select(path.alias("input")))
    rate_files = existing_files.filter(
        substr("path", length("input") + 1).rlike(rf"\A{RATE_PREFIX}[^/]*\.csv\z")
    )
    stale_files = rate_files.join(
        new_files.select(path.alias("path")), "path", "left_anti"
    )
    if sample_paths := [
        file.path for file in stale_files.orderBy("path").take(_NAMED_IN_ERROR)
    ]:
        raise FileExistsError(
            f"nothing was published, because {stale_files.count()} outdated code files would stay beside newer provider "
            f"files. Remove them or choose another prefix: {', '.join(sample_paths)}"
        )


def describe_csv_files(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Return the ``object_key``, ``document``, row count and maximum rate of each CSV file in the document folders.

    Folders are listed on the executors, and large files are split across multiple tasks.
    """
    files = list_published_files(spark, folder, "*.csv")
    records = read_records(
        files,
        {"amount": "negotiated_rate"},
        optional=["amount"],
        split_bytes=split_bytes,
    )
    totals = records.rows.groupBy("file_id").agg(
        count("*").alias("n_rows"),
        F.max(col("amount").try_cast("double")).alias("max_rate"),
    )
    return files.join(totals, "file_id", "left").select(
        substring_index("path", "/", -2).alias("object_key"),
        document_from_path("path").alias("document"),
        null_to_zero("n_rows").alias("n_rows"),
        "max_rate",
    )


def split_by_state(
    providers: DataFrame,
    items: DataFrame,
    registry: DataFrame,
    document_key: str,
    folder: str,
) -> DataFrame:
    """Write ``state_<state>.json.gz``, a valid document, for each state in which a document has registry providers.

    Each file contains those providers as local entries, plus the items and rates that reference them in source order,
    with no dangling references. A document can be any size, but each entry must fit in a single row. Returns the
    ``document_key``, ``state`` and ``path`` columns.
    """
    state_key = [document_key, "state"]
    group_key = [document_key, "provider_group_id"]
    name = concat(
        _document_folder(document_key), file_name("state_", "state", ".json.gz")
    ).alias("name")
    npi_states = stage(
        registry.select("npi", ascii_upper("state").alias("state")).dropna().distinct(),
        "states",
    )
    entries = stage(
        _build_local_entries(providers.join(npi_states, "npi"), state_key),
        "state-entries",
    )
    documents = entries.select(state_key).distinct().select("*", name)
    references = stage(
        _explode_references_by_state(
            items, entries.select(*group_key, "state"), document_key
        ),
        "state-citations",
    )

    def build_literal_fragments(part: int, text: str) -> DataFrame:
        return documents.select(
            "name", _section_key(part, lit(0)), lit(text).alias("text")
        )

    def partition_by_run(
        elements: DataFrame, run_key: list[str], sort_column: str, run_size: int
    ) -> DataFrame:
        """Repartition elements by ``run_key`` and flag the ``first`` element of each output document."""
        first_elements = stage(
            elements.groupBy(state_key).agg(F.min(sort_column).alias(sort_column)),
            "first-elements",
        )
        elements, first_elements = (
            df.select("*", _run_id(sort_column, run_size)).repartition(*run_key)
            for df in (elements, first_elements)
        )
        return elements.join(
            first_elements.withColumn("first", lit(True)),
            [*state_key, "run", sort_column],
            "left",
        )

    def build_array_fragments(
        part: int,
        elements: DataFrame,
        run_key: list[str],
        sort_column: str,
        value: Column,
    ) -> DataFrame:
        text = concat(when(col("first"), "\n").otherwise(",\n"), to_json(value)).alias(
            "text"
        )
        fragments = (
            elements.select(*state_key, "run", sort_column, text)
            .repartition(*run_key)
            .sortWithinPartitions(*run_key, sort_column)
        )
        return fragments.select(name, _section_key(part, col("run")), "text")

    entry_run_key = [*state_key, "run"]
    item_run_key = [document_key, "run"]
    local_entries = partition_by_run(
        entries, entry_run_key, "provider_group_id", _IDS_PER_RUN
    )
    state_items = _join_item_details(
        items,
        partition_by_run(references, item_run_key, "item_id", _ITEMS_PER_RUN),
        document_key,
    )
    entry_struct = struct("provider_group_id", "provider_groups")
    fragments = (
        build_literal_fragments(0, f'{{"{ENTRY_SECTION}":[')
        .union(
            build_array_fragments(
                1, local_entries, entry_run_key, "provider_group_id", entry_struct
            )
        )
        .union(build_literal_fragments(2, f'\n],"{ITEM_SECTION}":['))
        .union(
            build_array_fragments(
                3, state_items, item_run_key, "item_id", _filtered_item_struct()
            )
        )
        .union(build_literal_fragments(4, "\n]}\n"))
    )
    # Let Spark join items co-partitioned by run, which keeps the output ordered without another shuffle or sort.
    with default_setting(
        items.sparkSession, "spark.sql.requireAllClusterKeysForCoPartition", "false"
    ):
        written_files = write_named_files(fragments, folder, compress=True)
    return documents.join(written_files, "name").drop("name")


def _run_id(id_column: str, run_size: int) -> Column:
    return floor(col(id_column) / run_size).alias("run")


def _section_key(part: int, run_id: Column) -> Column:
    return struct(lit(part).alias("part"), run_id.alias("run")).alias("section")


def _build_local_entries(members: DataFrame, state_key: list[str]) -> DataFrame:
    entry_key = [*state_key, "provider_group_id"]
    tin = struct(col("tin_type").alias("type"), col("tin_value").alias("value")).alias(
        "tin"
    )
    groups = members.groupBy(*entry_key, tin).agg(
        sort_array(collect_set("npi")).alias("npi")
    )
    return groups.groupBy(entry_key).agg(
        sort_array(collect_list(struct("npi", "tin"))).alias("provider_groups")
    )


def _explode_references_by_state(
    items: DataFrame, group_states: DataFrame, document_key: str
) -> DataFrame:
    """Return one row per provider reference and group state, with its position in the item. Skips unpriced rates."""
    item_key = [document_key, "item_id"]
    return (
        items.select(
            *item_key, posexplode("negotiated_rates").alias("rate_pos", "rate")
        )
        .filter(size("rate.negotiated_prices") > 0)
        .select(*item_key, "rate_pos", posexplode("rate.provider_references"))
        .select(
            *item_key, "rate_pos", "pos", null_to_zero("col").alias("provider_group_id")
        )
        .join(group_states, [document_key, "provider_group_id"])
    )


def _collect_referenced_ids(references: DataFrame, item_key: list[str]) -> DataFrame:
    """Per item and state, collect into ``kept`` the priced rates that reference the state's groups, with those IDs."""
    ordered_ids = sort_array(collect_list(struct("pos", "provider_group_id")))[
        "provider_group_id"
    ]
    return (
        references.groupBy(*item_key, "state", "first", "rate_pos")
        .agg(ordered_ids.alias("ids"))
        .groupBy(*item_key, "state", "first")
        .agg(sort_array(collect_list(struct("rate_pos", "ids"))).alias("kept"))
    )


def _join_item_details(
    items: DataFrame, references: DataFrame, document_key: str
) -> DataFrame:
    """Join the :func:`_collect_referenced_ids` result to item text columns and ``prices``, co-partitioned by run."""
    item_key = [document_key, "run", "item_id"]
    prices = col("negotiated_rates.negotiated_prices").alias("prices")
    item_details = items.select(
        document_key,
        _run_id("item_id", _ITEMS_PER_RUN),
        "item_id",
        *ITEM_TEXT_COLUMNS,
        prices,
    )
    return _collect_referenced_ids(references, item_key).join(
        item_details.repartition(document_key, "run"), item_key
    )


def _filtered_item_struct() -> Column:
    def build_rate_struct(rate_refs: Column) -> Column:
        prices = get("prices", rate_refs["rate_pos"])
        return struct(
            rate_refs["ids"].alias("provider_references"),
            prices.alias("negotiated_prices"),
        )

    return struct(
        *ITEM_TEXT_COLUMNS,
        transform("kept", build_rate_struct).alias("negotiated_rates"),
    )
