"""Jobs that run the corpus operators with production settings on a directory of tables.

Each job takes a SparkSession and a directory containing ``documents`` and, where needed, ``benchmark``, ``labels``,
``conversations`` or ``embeddings``. Large outputs such as ids and texts are reduced to counts and checksums. Tokenizer
files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrow_udf,
    col,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    sort_array,
    struct,
    try_sum,
)

from ratelake.llm import (
    chat,
    decontamination,
    language_id,
    licenses,
    lm_scoring,
    near_duplicates,
    packing,
    quality,
    repeats,
    token_counts,
    token_files,
    vector_codes,
)
from ratelake.llm.arrays import from_list_array
from ratelake.llm.corpus import materialize
from ratelake.llm.tokens import TokenIds
from ratelake.sources.tables import load_table, load_tables
from ratelake.storage import scratch_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 1024
# Basic notice phrases for the three most common licenses. The license report also counts these separately.
BASE_NOTICES = ("mit license", "apache license", "general public license")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _ids_crc32(token_ids_col: str) -> Column:
    @arrow_udf("long")
    def compute_checksums(token_id_lists: pa.Array) -> pa.Array:
        return TokenIds(*from_list_array(token_id_lists)).checksums()

    return compute_checksums(token_ids_col).alias("ids_crc32")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark 10-grams, with a summary of the matched items."""
    matches = decontamination.find_contamination(
        *load_tables(spark, data_dir, "documents", "benchmark")
    )
    n_matched_words = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return matches.select(
        "doc_id",
        "n_words",
        n_matched_words.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's score and perplexity under a leave-one-out trigram model."""
    return lm_scoring.score_documents(load_table(spark, data_dir, "documents"))


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files with end-of-document id 0, then read back their offsets and checksums."""
    path = scratch_dir(spark, "token-files")
    documents = load_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents,
        path,
        _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir),
        end_id=0,
    )
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", _ids_crc32("token_ids")
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    documents = load_table(spark, data_dir, "documents")
    counts = token_counts.count_tokens(
        documents, _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def document_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training for evaluation."""
    documents = load_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    vocabulary_path = _resolve_tokenizer_path(MULTILINGUAL_VOCABULARY, tokenizer_dir)
    model = language_id.fit_language_model(
        documents.filter(~is_held_out), vocabulary_path
    )
    predictions = language_id.identify_languages(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def fit_quality_to_labels(documents: DataFrame, data_dir: str) -> np.ndarray:
    """Fit quality log-ratios, using documents that ``labels`` marks as good and not as toxic for the trusted set."""
    labels = load_table(documents.sparkSession, data_dir, "labels")
    trusted_ids = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return quality.fit_log_ratios(
        documents, quality.sample_trusted(documents, trusted_ids)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, likelihood-ratio score and whether it passes the quality filter."""
    documents = load_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        documents, fit_quality_to_labels(documents, data_dir)
    )


def chat_samples(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render each conversation from each participant's perspective, with token ids and a loss mask."""
    samples = chat.render_per_speaker(load_table(spark, data_dir, "conversations"))
    return chat.with_token_masks(
        samples, _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in duplicate 200-byte substrings, with a digest of the remaining bytes."""
    return repeats.find_duplicate_spans(
        load_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group at 85% similarity, and flag each group's representative."""
    documents = load_table(spark, data_dir, "documents")
    groups = near_duplicates.group_near_duplicates(
        documents, near_duplicates.SimilarityConfig(percent=85)
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 2,048 tokens, with end-of-document id 1 and padding id 0."""
    return packing.pack_sequences(
        documents,
        _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir),
        end_id=1,
        pad_id=0,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in its training sequence, with a checksum instead of its token ids."""
    documents = load_table(spark, data_dir, "documents")
    chunks = packing.pack_documents(
        documents, _resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), end_id=1
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 16-byte code and quantization error, its label's total error, and a codebook digest."""
    codes, codebooks = vector_codes.compress_vectors(
        load_table(spark, data_dir, "embeddings"), carried=["label"]
    )
    codes = codes.withColumn("label", struct("label"))
    label_errors = materialize(
        codes.groupBy("label").agg(try_sum("error").alias("label_error")),
        "label-errors",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return codes.join(label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's ``BASE_NOTICES`` positions, detected licenses and license restrictiveness score."""
    matches = licenses.scan_licenses(load_table(spark, data_dir, "documents"))
    return matches.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(sort_array(array_distinct("base.label")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )
