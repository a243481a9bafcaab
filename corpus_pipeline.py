"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the table directory. Every stage except the last
preserves its input columns. The first stage drops null and empty texts and the second drops duplicate rows; all
stages accept empty input. Rows with the same id are deduplicated using the text hash as a tiebreaker. Extra
columns are passed through regardless of their names, and no stage truncates very long texts.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from ratelake.llm.corpus import settled, alias_passthrough_columns
from ratelake.llm.decontamination import drop_contaminated
from ratelake.llm.near_duplicates import drop_near_duplicates
from ratelake.llm.quality import filter_by_quality
from ratelake.llm.queries import fit_quality_to_labels, training_sequences
from ratelake.llm.repeats import remove_duplicate_spans
from ratelake.sources.tables import load_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the count-based heuristics or do not resemble those labelled as high quality."""
    return filter_by_quality(docs, fit_quality_to_labels(docs, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated 200-byte span and recompute ``n_chars`` if the column exists."""
    deduplicated = remove_duplicate_spans(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = length("text").cast(docs.schema["n_chars"].dataType)
    return (
        alias_passthrough_columns(deduplicated, ("text", "n_chars"))
        .withColumn("n_chars", n_chars)
        .toDF(*docs.columns)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, load_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of 2,048 ``input_ids``, with the ``doc_ids`` and lengths of its segments."""
    return training_sequences(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = load_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = settled(partial(apply_stage, spark))(docs, sf_dir)
    return docs
