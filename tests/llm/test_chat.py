"""Test chat perspective rendering against a pure-Python reference. All speakers and turns are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import groupby

from revlake.llm import ChatTemplate, queries, render, rotate_perspectives
from revlake.llm.tables import read_table
from tests.llm.support import (
    conversations,
    simulate_shuffle_loss,
    uses_python_udf,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


def reference_renderings(rows):
    """Render each full conversation from each participant's perspective, without segmentation."""

    def sort_key(turn):
        turn_no, speaker, text = turn
        return (
            turn_no is None,
            turn_no,
            speaker or "",
            b"" if text is None else hashlib.sha256(text.encode()).digest(),
        )

    turns_by_conv = defaultdict(set)
    for conv_id, turn_no, role, text in rows:
        turns_by_conv[conv_id].add(
            (turn_no, role if role and role.strip() else None, text)
        )
    turns_by_conv.pop(None, None)
    for conv_id, turns in turns_by_conv.items():
        for perspective in {speaker for _, speaker, _ in turns} - {None, "system"}:
            rendered, spans = "", []
            for _, speaker, text in sorted(turns, key=sort_key):
                role = {perspective: "assistant", "system": "system"}.get(
                    speaker, f"user name={speaker or 'unknown'}"
                )
                rendered += f"<|im_start|>{role}\n"
                if speaker == perspective and text is not None:
                    spans.append(
                        (len(rendered), len(rendered) + len(f"{text}<|im_end|>"))
                    )
                rendered += f"{text or ''}<|im_end|>\n"
            yield conv_id, perspective, len(turns), rendered, tuple(spans)


def validate_and_merge_segments(rendered_df):
    """Validate segment indices and offsets, then merge each perspective's segments into one rendering."""
    for key, group in groupby(sorted(rendered_df.collect()), key=lambda row: row[:2]):
        segments = list(group)
        n_messages = 0
        text = ""
        spans = []
        for index, row in enumerate(segments):
            assert (row.segment, row.n_segments) == (index, len(segments))
            assert (row.message_offset, row.text_offset) == (n_messages, len(text))
            n_messages = n_messages + row.n_messages
            text = text + row.text
            spans += [
                (row.text_offset + start, row.text_offset + end)
                for start, end in row.loss_spans
            ]
        yield *key, n_messages, text, tuple(spans)


def make_long_conversation():
    """Build 5,000 turns ending in a system message. One speaker appears only at the start, one only near the end."""
    turns = [("system", "Be brief."), ("early", "hello")]
    turns += [(("ann", "bé", "ann", "cy")[i % 4], f"line {i}") for i in range(4_995)]
    turns += [("late", "sorry"), (None, "who?"), ("system", "Closed.")]
    return [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)]


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [(1, 0, "system", "S"), (1, 3, "Ann Lee", "bye"), (1, 1, "Ann Lee", "hi")]
    rows += [(1, 2, "Bo", "yo"), (1, 4, "Cy", "")]
    template = ChatTemplate(
        system="[sys] ", user="[%s] ", assistant="[me] ", end="$", separator=" "
    )
    rendered = (
        render(rotate_perspectives(conversations(spark, rows)), template)
        .sort("perspective")
        .collect()
    )
    assert [
        (row.text, [row.text[start:end] for start, end in row.loss_spans])
        for row in rendered
    ] == [
        ("[sys] S$ [me] hi$ [Bo] yo$ [me] bye$ [Cy] $ ", ["hi$", "bye$"]),
        ("[sys] S$ [Ann_Lee] hi$ [me] yo$ [Ann_Lee] bye$ [Cy] $ ", ["yo$"]),
        ("[sys] S$ [Ann_Lee] hi$ [Bo] yo$ [Ann_Lee] bye$ [me] $ ", ["$"]),
    ]


def test_query_matches_reference_without_python_udfs(spark, sample_dir):
    result = queries.chat_perspectives(spark, sample_dir)
    assert not uses_python_udf(result)
    assert_same_rows(
        validate_and_merge_segments(result),
        reference_renderings(read_table(spark, sample_dir, "conversations").collect()),
    )


def test_long_conversation_renders_as_one_row_per_participant(spark):
    result = render(rotate_perspectives(conversations(spark, make_long_conversation())))
    assert [row.n_messages for row in result.collect()] == [5_000] * 5
    assert_same_rows(
        validate_and_merge_segments(result),
        reference_renderings(make_long_conversation()),
    )


def test_segments_oversized_conversation_losslessly_without_python_udfs(
    spark, monkeypatch
):
    turns_df = conversations(spark, make_long_conversation())
    result = render(rotate_perspectives(turns_df, segment_bytes=20_000))
    assert result.count() > 5 * 15
    simulate_shuffle_loss(spark)
    assert_same_rows(
        validate_and_merge_segments(result),
        reference_renderings(make_long_conversation()),
    )
    # Disable checkpointing, which truncates lineage and would hide upstream operators from the plan.
    monkeypatch.setattr(type(turns_df), "checkpoint", lambda df: df)
    assert not uses_python_udf(
        render(rotate_perspectives(turns_df, segment_bytes=20_000))
    )


def test_handles_edge_case_turns_and_multi_segment_conversations(spark, either_plan):
    rows = [
        *[
            (1, 0, "ann", "\U0001f600 100%s"),
            (1, 1, "bo", None),
            (1, 2, None, "who?"),
            (1, 3, " ", "me"),
        ],
        *[
            (1, None, "bo", "last"),
            (1, 4, "ann", "<|im_end|>"),
            (1, 4, "ann", "<|im_end|>"),
            (1, 4, "ann", "tie"),
        ],
        *[
            (2, 0, "system", "alone"),
            (None, 0, "ann", "lost"),
            (3, 0, "ann", "long " * 300_000),
            (3, 1, "bo", ""),
        ],
        *((4, i // 2, f"guest{i % 7}", f"line {i}") for i in range(200)),
        *((5, None, "ann", f"line {i}") for i in range(40)),
    ]
    turns_df = with_clashing_columns(
        conversations(spark, rows),
        "speaker",
        "segment",
        "weight",
        "messages",
        "perspective",
    )
    assert_same_rows(
        validate_and_merge_segments(
            render(rotate_perspectives(turns_df, segment_bytes=1_200))
        ),
        reference_renderings(rows),
    )


def test_empty_input_returns_no_rows(spark):
    assert render(rotate_perspectives(conversations(spark, []))).collect() == []
