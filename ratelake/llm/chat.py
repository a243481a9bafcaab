"""Build training samples from multi-party dialogues by treating each participant in turn as the assistant."""

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    isnull,
    lit,
    octet_length,
    replace,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ratelake.llm.arrays import to_list_array, lengths_to_offsets
from ratelake.llm.corpus import materialize, alias_passthrough_columns
from ratelake.llm.ordering import with_positions
from ratelake.llm.tasks import map_text_slices
from ratelake.llm.tokens import get_encoder, read_tokenizer

SYSTEM = "system"
UNKNOWN_SPEAKER = "unknown"
PART_BYTES = 128 << 10
# Bytes counted per turn in addition to its role and text, so that a part of empty turns is still bounded in size.
TURN_OVERHEAD = 64
_TURN_ORDER = ["no_turn", "turn", "role", "text_hash"]


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is rendered as ``start``, a role line, the text, ``end`` and a newline."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"

    def defuse(self, text: Column) -> Column:
        """Escape template markers in a text or name by inserting a space, so that it cannot inject a turn."""
        for marker in (self.start, self.end):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_speaker(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render every dialogue once per participant.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Every role except ``system``
    is a participant. In a speaker's sample, that speaker's turns have the role ``assistant``, system turns are
    unchanged, and the others become ``user name=<role>``, percent-encoded unless the role is a plain word.
    The result has ``conv_id``, ``speaker``, ``part``, ``n_parts``, ``n_turns``, ``text`` and ``loss_spans``, the
    character ranges ``(start, stop)`` to train on: the speaker's own texts with their end markers.

    Parts exist only to limit row size. A sample is split at turn boundaries about every ``part_bytes``, so even a very
    long turn is never split. Every participant gets every part, and :func:`merge_sample_parts` reconstructs the
    unsplit rendering exactly. A part's ``loss_spans`` are relative to the start of its own text.

    Null text is treated as empty, a null role becomes the speaker ``unknown``, null turn numbers sort last, and rows
    with a null ``conv_id`` form one conversation. Ties on turn number are broken by role and then by text hash, and
    rows are not deduplicated. A conversation with only system turns has no participants and produces no samples.
    """
    rows = alias_passthrough_columns(turns, ("conv_id", "turn", "role", "text")).select(
        struct("conv_id").alias("conversation"),
        isnull("turn").alias("no_turn"),
        "turn",
        coalesce(col("role").cast("string"), lit(UNKNOWN_SPEAKER)).alias("role"),
        xxhash64("text").alias("text_hash"),
        template.defuse(coalesce(col("text").cast("string"), lit(""))).alias("text"),
    )
    rows = rows.withColumn(
        "n_bytes",
        octet_length("role").cast("long") + octet_length("text") + TURN_OVERHEAD,
    )
    sizes = rows.groupBy("conversation").agg(F.sum("n_bytes").alias("total"))
    oversized = materialize(
        sizes.filter(col("total") > part_bytes), "long-conversations"
    )
    long_turns = with_positions(
        rows.join(oversized, "conversation", "left_semi"),
        "conversation",
        _TURN_ORDER,
        "n_bytes",
    )
    long_turns = long_turns.select(
        *rows.columns, expr(f"position div {part_bytes}").alias("slot")
    )
    all_turns = long_turns.unionByName(
        rows.join(oversized, "conversation", "left_anti").withColumn("slot", lit(0))
    )
    sorted_turns = sort_array(collect_list(struct(*_TURN_ORDER, "text")))
    parts = all_turns.groupBy("conversation", "slot").agg(sorted_turns.alias("turns"))
    rendered = transform(
        "turns", lambda turn: _render_turn(turn, col("speaker"), template)
    )
    # Use a sort-merge join: both sides grow with the corpus, and shuffling by part spreads long conversations over tasks.
    samples = parts.join(
        _speakers_by_part(rows, long_turns).hint("merge"), ["conversation", "slot"]
    )
    return samples.withColumn("rendered", rendered).select(
        "conversation.conv_id",
        "speaker",
        "part",
        "n_parts",
        size("rendered").cast("long").alias("n_turns"),
        array_join("rendered.text", "").alias("text"),
        _loss_spans(col("rendered")).alias("loss_spans"),
    )


def _speakers_by_part(turns: DataFrame, long_turns: DataFrame) -> DataFrame:
    """Return one row per conversation participant for each ``slot`` (byte range) in which any turn starts."""
    window = Window.partitionBy("conversation")
    part_columns = {
        "part": count("*").over(window.orderBy("slot")) - 1,
        "n_parts": count("*").over(window),
    }
    slots = materialize(
        long_turns.select("conversation", "slot").distinct().withColumns(part_columns),
        "parts",
    )
    speakers = (
        turns.filter(col("role") != SYSTEM)
        .select("conversation", col("role").alias("speaker"))
        .distinct()
    )
    return speakers.join(slots, "conversation", "left").fillna(
        {"slot": 0, "part": 0, "n_parts": 1}
    )


def _render_turn(turn: Column, speaker: Column, template: ChatTemplate) -> Column:
    """Return the rendered ``text`` and ``n_trained``, the length of the loss span that ends at its final newline."""
    is_assistant = turn["role"] == speaker
    name = when(turn["role"].rlike(r"\A[\p{L}\p{N}_.-]*+\z"), turn["role"]).otherwise(
        url_encode(turn["role"])
    )
    user_role = concat(lit("user name="), template.defuse(name))
    role = (
        when(is_assistant, "assistant")
        .when(turn["role"] == SYSTEM, SYSTEM)
        .otherwise(user_role)
    )
    text = concat(
        lit(template.start), role, lit("\n"), turn["text"], lit(f"{template.end}\n")
    )
    n_trained = when(
        is_assistant, F.length(turn["text"]) + len(template.end)
    ).otherwise(0)
    return struct(text.alias("text"), n_trained.alias("n_trained"))


def _loss_spans(rendered: Column) -> Column:
    def add_turn(acc: Column, turn: Column) -> Column:
        length = acc["length"] + F.length(turn["text"])
        span = struct(
            (length - 1 - turn["n_trained"]).alias("start"), (length - 1).alias("stop")
        )
        spans = when(turn["n_trained"] > 0, array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(length.alias("length"), spans.alias("spans"))

    return aggregate(rendered, _empty_span_accumulator(), add_turn)["spans"]


def _empty_span_accumulator() -> Column:
    return struct(
        lit(0).alias("length"),
        array().cast("array<struct<start:int,stop:int>>").alias("spans"),
    )


def with_token_masks(
    samples: DataFrame, tokenizer_path: str, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add ``token_ids``, a per-token ``loss_mask``, and ``token_offset``, the number of tokens in earlier parts.

    The text is tokenized in segments split at loss span boundaries, so no token is partially masked.
    Only the template's markers are encoded as special tokens. Any other special token in the text is encoded as
    plain text, so a turn cannot end the document.
    """
    tokenizer_config = json.loads(read_tokenizer(tokenizer_path))
    for token in tokenizer_config.get("added_tokens", []):
        token["special"] &= token["content"] not in (template.start, template.end)
    tokenizer_json = json.dumps(tokenizer_config)
    samples = samples.drop("token_ids", "loss_mask", "token_offset")

    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        segments, segment_mask, n_segments = [], [], []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["loss_spans"].to_pylist()
        ):
            boundaries = [
                0,
                *(span[field] for span in spans for field in ("start", "stop")),
                len(text),
            ]
            segments += [
                text[start:stop] for start, stop in zip(boundaries, boundaries[1:])
            ]
            segment_mask += [False, True] * len(spans) + [False]
            n_segments.append(len(boundaries) - 1)
        ids = get_encoder(tokenizer_json, specials_as_text=True).encode(
            pa.array(segments, pa.large_string())
        )
        row_offsets = ids.bounds[lengths_to_offsets(n_segments)]
        return {
            **dict(zip(batch.column_names, batch.columns)),
            "token_ids": to_list_array(ids.values, row_offsets),
            "loss_mask": to_list_array(
                np.repeat(segment_mask, np.diff(ids.bounds)), row_offsets
            ),
        }

    token_schema = StructType.fromDDL("token_ids array<int>, loss_mask array<boolean>")
    schema = StructType(samples.schema.fields + token_schema.fields)
    single_part = map_text_slices(
        samples.filter("n_parts = 1"), tokenize_batch, schema
    ).withColumn("token_offset", lit(0).cast("long"))
    multi_part = map_text_slices(samples.filter("n_parts > 1"), tokenize_batch, schema)
    multi_part = materialize(
        multi_part.withColumn("sample", struct("conv_id", "speaker")), "encoded-parts"
    )
    n_tokens = col("n_tokens")
    offset = (
        F.sum(n_tokens).over(Window.partitionBy("sample").orderBy("part")) - n_tokens
    )
    offsets = multi_part.select(
        "sample", "part", size("token_ids").alias("n_tokens")
    ).withColumn("token_offset", offset)
    return single_part.union(
        multi_part.join(offsets, ["sample", "part"]).select(single_part.columns)
    )


def merge_sample_parts(samples: DataFrame) -> DataFrame:
    """Merge parts into one row per conversation and speaker, including any token masks. Each sample must fit in a row."""

    def add_spans(acc: Column, part: Column) -> Column:
        def shift_span(span: Column) -> Column:
            return struct(
                *[
                    (span[field] + acc["length"]).alias(field)
                    for field in ("start", "stop")
                ]
            )

        spans = concat(acc["spans"], transform(part["loss_spans"], shift_span))
        return struct(
            (acc["length"] + F.length(part["text"])).alias("length"),
            spans.alias("spans"),
        )

    token_columns = [
        name for name in ("token_ids", "loss_mask") if name in samples.columns
    ]
    sorted_parts = sort_array(
        collect_list(struct("part", "text", "loss_spans", *token_columns))
    )
    return (
        samples.groupBy("conv_id", "speaker")
        .agg(F.sum("n_turns").alias("n_turns"), sorted_parts.alias("parts"))
        .select(
            "conv_id",
            "speaker",
            "n_turns",
            concat_ws("", "parts.text").alias("text"),
            aggregate("parts", _empty_span_accumulator(), add_spans)["spans"].alias(
                "loss_spans"
            ),
            *[flatten(f"parts.{name}").alias(name) for name in token_columns],
        )
    )
