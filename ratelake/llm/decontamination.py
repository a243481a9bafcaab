"""Finding and removing benchmark passages in training documents, with built-in functions only.

The benchmark's word windows are hashed and broadcast. Documents are scanned where they lie: at each word that
opens some window, the words from there on are hashed and looked up, and a hit is confirmed on the words
themselves. Only confirmed hits are shuffled.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A to Z lower-cased. A benchmark has an
``item_id`` and a ``text``. An item with fewer words than a window is one window; one without words has none.
"""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_prepend,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from ratelake.llm.corpus import (
    document_key,
    select_id_and_text,
    split_by_bloom_filter,
    materialize,
    restore_column_names,
    alias_passthrough_columns,
)

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 64 << 20
# Every ASCII character other than a letter or digit.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# What a broadcast row takes at most beside its text, for itself and for each of its words.
_ROW_OVERHEAD, _WORD_OVERHEAD = 128, 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """For every row: ``doc_id``, ``n_words``, the ``spans`` of words within a benchmark window, and ``item_ids``.

    Spans are maximal, ordered ranges ``(start, stop)`` of word numbers from 0. ``item_ids`` lists the items with
    an occurring window once each, sorted as strings; an item without an id makes spans but is not listed. A null
    text has no words. Rows with a null or repeated id are each judged on their own text. An empty benchmark hits
    nothing, and one beyond ``max_broadcast_bytes`` is looked for in several scans. A very long text is scanned whole,
    within its row.
    """
    texts = select_id_and_text(docs)
    n_words = regexp_count(coalesce("text", lit("")), lit(_WORD_PATTERN)).cast("long")
    sizes = texts.select(
        "doc_id", document_key().alias("key"), n_words.alias("n_words")
    )
    return sizes.join(
        _find_contaminated_spans(texts, benchmark, window_words, max_broadcast_bytes),
        "key",
        "left",
    ).select(
        "doc_id",
        "n_words",
        *[coalesce(name, array()).alias(name) for name in ("spans", "item_ids")],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """The rows of ``docs`` in which no benchmark window occurs, unchanged."""
    findings = _find_contaminated_spans(
        select_id_and_text(docs), benchmark, window_words, MAX_BROADCAST_BYTES
    )
    keys = materialize(findings.select("key"), "contaminated")
    suspects, clean = split_by_bloom_filter(
        alias_passthrough_columns(docs).withColumn("key", document_key()), keys, "key"
    )
    return restore_column_names(
        docs, clean.unionByName(suspects.join(keys, "key", "left_anti"))
    )


def cut_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """All rows of ``docs``, with each word that is hit, and the separators after it, cut out of ``text``."""
    findings = _find_contaminated_spans(
        select_id_and_text(docs), benchmark, window_words, MAX_BROADCAST_BYTES
    )
    spans = materialize(findings.select("key", "spans"), "contaminated")
    suspects, untouched = split_by_bloom_filter(
        alias_passthrough_columns(docs).withColumn("key", document_key()), spans, "key"
    )
    rows = suspects.join(spans, "key", "left")
    is_hit = isnotnull("spans")
    words = when(
        is_hit, regexp_extract_all("text", lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    )
    clean_starts = array_prepend("spans.stop", 0)
    clean_stops = array_append("spans.start", F.size("words"))
    clean = zip_with(
        clean_starts,
        clean_stops,
        lambda start, stop: F.slice("words", start + 1, stop - start),
    )
    rest = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0), array_join(flatten(clean), "")
    )
    cut = rows.withColumn("words", words).withColumn(
        "text", when(is_hit, rest).otherwise(col("text"))
    )
    return restore_column_names(docs, untouched.union(cut.select(untouched.columns)))


def _words(text: str) -> Column:
    return regexp_extract_all(
        translate(text, string.ascii_uppercase, string.ascii_lowercase),
        lit(_WORD_PATTERN),
        0,
    )


def _find_contaminated_spans(
    texts: DataFrame, benchmark: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """``key``, ``spans`` and ``item_ids`` of each distinct document with a hit."""
    shares = _split_for_broadcast(
        materialize(
            _build_benchmark_windows(benchmark, window_words), "benchmark-windows"
        ),
        max_bytes,
    )
    # Each scan is finished before the next, so that only one share is in memory at a time.
    hits = reduce(
        DataFrame.union,
        [
            materialize(_find_window_matches(texts, share), "benchmark-hits")
            for share in shares
        ],
    ).distinct()
    in_order = Window.partitionBy("key").orderBy("start", "stop")
    reach = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens_span = coalesce(col("start") > reach, lit(True))
    item_ids = array_sort(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    return (
        hits.withColumn("opens_span", opens_span)
        .withColumn("span", count_if("opens_span").over(in_order))
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), item_ids)
        .groupBy("key")
        .agg(array_sort(collect_list(struct("start", "stop"))).alias("spans"), item_ids)
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string"), _words("text").alias("words")
    ).filter(F.size("words") > 0)
    starts = sequence(lit(1), greatest(F.size("words") - window_words + 1, lit(1)))
    placed = items.select("item_id", "words", explode(starts).alias("start"))
    return placed.select(
        "item_id", F.slice("words", col("start"), window_words).alias("window")
    ).distinct()


def _split_for_broadcast(windows: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deal the windows into shares that are measured to stay within ``max_bytes``."""
    text_bytes = octet_length(concat_ws("", "item_id", "window")).cast("long")
    size = text_bytes + _ROW_OVERHEAD + _WORD_OVERHEAD * F.size("window")
    n_shares = 1
    while True:
        share = pmod(xxhash64("item_id", "window"), lit(n_shares))
        sizes = windows.groupBy(share).agg(
            F.sum(size).alias("total"), F.max(size).alias("single")
        )
        largest_share, largest_window = sizes.select(
            F.max("total"), F.max("single")
        ).first()
        if (largest_share or 0) <= max_bytes:
            return [windows.filter(share == number) for number in range(n_shares)]
        if largest_window > max_bytes:
            raise ValueError(
                f"one benchmark window takes {largest_window} bytes; raise max_broadcast_bytes"
            )
        n_shares *= 2


def _find_window_matches(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Every occurrence of a window: ``key``, ``start``, ``stop`` and ``item_ids``. Documents are not shuffled."""
    index = windows.groupBy("window").agg(collect_set("item_id").alias("item_ids"))
    openers = windows.select(
        col("window")[0].alias("word"), F.size("window").alias("length")
    ).distinct()
    passage = F.slice("words", col("start") + 1, col("length"))
    # As a plain equality this would become part of the join key, and every passage would be copied for the probe.
    is_confirmed = array_contains(array("window"), passage)
    return (
        texts.select(document_key().alias("key"), _words("text").alias("words"))
        # The outer form keeps the optimizer from splitting each text a second time to test for words.
        .select("key", "words", posexplode_outer("words").alias("start", "word"))
        .join(broadcast(openers), "word")
        .join(
            broadcast(index), (xxhash64(passage) == xxhash64("window")) & is_confirmed
        )
        .select(
            "key", "start", (col("start") + F.size("window")).alias("stop"), "item_ids"
        )
    )
