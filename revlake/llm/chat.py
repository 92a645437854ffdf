"""Convert multi-speaker conversations into one training example per speaker.

This module uses only built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from revlake.functions.text import byte_count, digest
from revlake.plans.joins import KeyFilter, join_in_blocks
from revlake.plans.slices import TEXT_WEIGHT
from revlake.plans.timeline import along_timelines, running_sum
from revlake.session import materialize

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

_TURN_ORDER = ("is_unnumbered", "turn", "speaker", "digest")
# Estimated size of a turn, excluding its text and speaker.
_TURN_OVERHEAD_BYTES = 64
# Running totals over the preceding segments, used to compute offsets for any template.
_RUNNING_TOTAL_COLUMNS = (
    "n_messages",
    "n_system",
    "n_assistant",
    "content_chars",
    "name_chars",
)
_PARTICIPANT_BLOCKS = 16
_SPANS_PER_RUN = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Per-role message prefixes and a shared suffix. ``%s`` is the user's name. Defaults to ChatML."""

    system: str = "<|im_start|>system\n"
    user: str = "<|im_start|>user name=%s\n"
    assistant: str = "<|im_start|>assistant\n"
    end: str = "<|im_end|>"
    separator: str = "\n"


def rotate_perspectives(turns: DataFrame, *, segment_bytes: int = 4 << 20) -> DataFrame:
    """Build each conversation's ``messages`` once per participant, identified by ``perspective``.

    ``turns`` needs the columns ``conv_id``, ``turn`` (the sort key), ``role`` (the speaker) and ``text``. Every speaker
    except ``system`` is a participant. Each message has a ``role``, ``name`` and ``content``. The participant's own
    turns get the ``assistant`` role, ``system`` turns keep their role, and all others become named ``user`` messages.

    Each perspective includes every turn, and text is never truncated. The output is one row per perspective unless the
    conversation exceeds ``segment_bytes`` (by default about a million tokens). It is then split into ``n_segments``
    rows of about that size, ordered by ``segment``; ``earlier`` holds running totals over the preceding segments.

    Duplicate rows are dropped. Ties on turn number are broken by speaker, then by text digest, and null turn numbers
    sort last. A null or blank speaker becomes a user named ``unknown`` and gets no perspective. Null text becomes
    null content. Rows with a null ``conv_id`` and extra columns are ignored. Conversations with no participants
    and empty inputs produce no rows.
    """
    if segment_bytes < 1:
        raise ValueError(f"segment_bytes must be positive, not {segment_bytes}")
    normalized = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        when(col("role").rlike(r"\S"), col("role")).alias("speaker"),
        digest(col("text")).alias("digest"),
        "text",
    )
    conversation_sizes = normalized.groupBy("conv_id").agg(
        F.sum(_estimate_turn_bytes()).alias("weight")
    )
    oversized = materialize(conversation_sizes.filter(col("weight") > segment_bytes))
    if oversized.count():
        oversized_filter = KeyFilter(oversized, ["conv_id"])
        perspectives = _group_turns_by_conversation(
            oversized_filter.refused(normalized)
        ).unionByName(
            _group_turns_by_segment(oversized_filter.passed(normalized), segment_bytes)
        )
    else:
        perspectives = _group_turns_by_conversation(normalized)
    running_totals = struct(*_RUNNING_TOTAL_COLUMNS).alias("earlier")
    messages = transform("turns", _turn_to_message).alias("messages")
    return perspectives.select(
        "conv_id", "perspective", "segment", "n_segments", running_totals, messages
    )


def render(dialogues: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Replace ``messages`` from :func:`rotate_perspectives` with the rendered ``text`` and its mask, ``loss_spans``.

    Each span is a half-open range ``[start, end)`` of zero-based code point offsets, covering an assistant message's
    content and end marker. Null content renders as an empty string and is excluded from the loss. Content is never
    modified, and spans stay correct even if it contains template markers. In names, whitespace and the characters
    ``<|>`` are replaced with underscores. ``message_offset`` and ``text_offset`` locate a segment, and thus its spans,
    within the full rendered conversation. Existing columns with the same names as the outputs are overwritten.
    """
    suffix = template.end + template.separator

    def render_message(message: Column) -> Column:
        name = regexp_replace(message["name"], r"[\s<|>]", "_")
        header = (
            when(message["role"] == ASSISTANT, template.assistant)
            .when(message["role"] == SYSTEM, template.system)
            .otherwise(format_string(template.user, name))
        )
        n_loss_chars = when(
            message["role"] == ASSISTANT,
            F.length(message["content"]) + len(template.end),
        )
        text = concat_ws("", header, message["content"], lit(suffix))
        return struct(text.alias("text"), n_loss_chars.alias("n_trained"))

    output_columns = {
        "message_offset": col("earlier.n_messages"),
        "text_offset": _rendered_length(col("earlier"), template),
        "n_messages": array_size("messages"),
        "text": array_join("messages.text", ""),
        "loss_spans": _loss_spans(col("messages"), len(template.separator)),
    }
    rendered = dialogues.withColumn("messages", transform("messages", render_message))
    return rendered.withColumns(output_columns).drop("messages", "earlier")


def _group_turns_by_conversation(turns: DataFrame) -> DataFrame:
    """Collect each conversation's ``turns`` into one row per participant, using a single shuffle."""
    participants = array_distinct(
        F.filter("turns.speaker", lambda speaker: speaker != SYSTEM)
    )
    segment_columns = {"segment": lit(0), "n_segments": lit(1)} | dict.fromkeys(
        _RUNNING_TOTAL_COLUMNS, lit(0).cast("long")
    )
    dialogues = (
        turns.repartition("conv_id")
        .distinct()
        .groupBy("conv_id")
        .agg(_collect_sorted_turns())
    )
    return dialogues.withColumn("perspective", explode(participants)).withColumns(
        segment_columns
    )


def _group_turns_by_segment(turns: DataFrame, segment_bytes: int) -> DataFrame:
    """Collect ``turns`` into one row per segment and participant, without loading a whole conversation in one task."""
    weighted = turns.withColumn("weight", _estimate_turn_bytes())
    ordered = along_timelines(
        weighted,
        ["conv_id"],
        _TURN_ORDER,
        row_weight=TEXT_WEIGHT,
        so_far=running_sum("weight"),
    )
    segmented = materialize(
        ordered.withColumn("stretch", ceil(col("so_far") / segment_bytes))
    )
    segment_keys = ["conv_id", "stretch"]
    speaker_stats = segmented.groupBy(
        *segment_keys, col("speaker").alias("perspective")
    ).agg(count("*").alias("n_turns"), F.sum(F.length("text")).alias("n_chars"))
    segment_turns = segmented.groupBy(*segment_keys).agg(_collect_sorted_turns())
    return (
        _build_participant_segments(materialize(speaker_stats))
        .join(segment_turns.hint("merge"), segment_keys)
        .drop("stretch")
    )


def _build_participant_segments(speaker_stats: DataFrame) -> DataFrame:
    """Build one row per participant and segment, with running totals from per-speaker turn and character counts."""
    speaker = col("perspective")
    n_turns = col("n_turns")
    totals = {
        "n_messages": n_turns,
        "n_system": when(speaker == SYSTEM, n_turns),
        "content_chars": col("n_chars"),
        "name_chars": when(
            ~speaker.eqNullSafe(SYSTEM),
            n_turns * F.length(coalesce(speaker, lit(UNKNOWN_SPEAKER))),
        ),
    }

    def sum_preceding(name: str, *partition_keys: str) -> Column:
        window = (
            Window.partitionBy(*partition_keys)
            .orderBy("stretch")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(F.sum(name).over(window), lit(0))

    conversation_window = Window.partitionBy("conv_id")
    segments = (
        speaker_stats.groupBy("conv_id", "stretch")
        .agg(*(F.sum(value).alias(name) for name, value in totals.items()))
        .withColumns({name: sum_preceding(name, "conv_id") for name in totals})
        .withColumn(
            "segment", row_number().over(conversation_window.orderBy("stretch")) - 1
        )
        .withColumn("n_segments", F.max("segment").over(conversation_window) + 1)
    )
    participants = (
        speaker_stats.filter(speaker != SYSTEM).select("conv_id", speaker).distinct()
    )
    return (
        join_in_blocks(participants, segments, ["conv_id"], lit(_PARTICIPANT_BLOCKS))
        .join(speaker_stats, ["conv_id", "stretch", "perspective"], "left")
        .withColumn("n_assistant", sum_preceding("n_turns", "conv_id", "perspective"))
        .withColumn(
            "name_chars", col("name_chars") - col("n_assistant") * F.length(speaker)
        )
        .drop("n_turns", "n_chars")
    )


def _estimate_turn_bytes() -> Column:
    return byte_count(col("text")) + byte_count(col("speaker")) + _TURN_OVERHEAD_BYTES


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(struct(*_TURN_ORDER, "text"))).alias("turns")


def _rendered_length(counts: Column, template: ChatTemplate) -> Column:
    """Return the rendered length, in code points, of the messages summarized by ``counts``."""
    empty_header_length, named_header_length = (
        F.length(format_string(template.user, lit(name))) for name in ("", "x")
    )
    return (
        counts["n_system"] * len(template.system)
        + counts["n_assistant"] * len(template.assistant)
        + (counts["n_messages"] - counts["n_system"] - counts["n_assistant"])
        * empty_header_length
        + counts["name_chars"] * (named_header_length - empty_header_length)
        + counts["content_chars"]
        + counts["n_messages"] * len(template.end + template.separator)
    )


def _loss_spans(rendered_messages: Column, separator_length: int) -> Column:
    """Compute the loss spans. Appending copies an array, so spans are buffered and flushed in small batches."""
    empty_spans = array().cast("array<struct<start: int, end: int>>")

    def make_state(length: Column, spans: Column, buffer: Column) -> Column:
        return struct(length.alias("length"), spans.alias("spans"), buffer.alias("run"))

    def update_state(acc: Column, message: Column) -> Column:
        length = acc["length"] + F.length(message["text"])
        spans = acc["spans"]
        buffer = acc["run"]
        span = struct(
            (length - separator_length - message["n_trained"]).alias("start"),
            (length - separator_length).alias("end"),
        )
        return (
            when(message["n_trained"].isNull(), make_state(length, spans, buffer))
            .when(
                array_size(buffer) < _SPANS_PER_RUN,
                make_state(length, spans, array_append(buffer, span)),
            )
            .otherwise(make_state(length, concat(spans, buffer), array(span)))
        )

    initial_state = make_state(lit(0), empty_spans, empty_spans)
    return aggregate(
        rendered_messages,
        initial_state,
        update_state,
        lambda acc: concat(acc["spans"], acc["run"]),
    )


def _turn_to_message(turn: Column) -> Column:
    speaker = turn["speaker"]
    role = (
        when(speaker == col("perspective"), ASSISTANT)
        .when(speaker == SYSTEM, SYSTEM)
        .otherwise(USER)
    )
    name = when(role == USER, coalesce(speaker, lit(UNKNOWN_SPEAKER)))
    return struct(role.alias("role"), name.alias("name"), turn["text"].alias("content"))
